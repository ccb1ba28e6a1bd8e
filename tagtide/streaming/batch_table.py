"""A keyed, merge-on-read Parquet table that a stream updates with one delta per micro-batch."""

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tagtide.runtime import files

Merge = Callable[[str], Column]


class _Segment(NamedTuple):
    """One partition's data from batches ``first`` through ``last``, at compaction ``level``."""

    part: int
    first: int
    last: int
    level: int

    @property
    def name(self) -> str:
        return f"{self.first}_{self.last}_{self.level}"


class BatchTable:
    """A table with one segment folder per partition and batch, merged by key on read.

    ``key`` and ``values`` are DDL strings, such as ``"hashtag string"``. ``merge`` maps value
    columns to aggregate functions, such as ``F.sum``; other columns take the latest batch's value.
    ``part`` is an integer partition expression derived from the key, such as a day. Rewriting a
    batch overwrites it, so replays are idempotent.

    When a partition being written has ``fan_in`` segments at one level, they are compacted into one
    segment at the next level. This keeps both write and read amplification logarithmic. Superseded
    segments are deleted if this instance wrote them; those from an earlier run are only ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        values: str = "",
        merge: Mapping[str, Merge] | None = None,
        part: Column | None = None,
        fan_in: int = 8,
    ):
        self.spark = spark
        self.folder = folder
        self.key = StructType.fromDDL(key).names
        self.schema = StructType.fromDDL(f"{key}, {values}" if values else key)
        self.merge = merge or {}
        self.is_parted = part is not None
        self.part = (part if self.is_parted else F.lit(0)).cast("long")
        self.fan_in = fan_in
        self._written: set[_Segment] = set()

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, which must have at most one row per key, and return the stored rows."""
        parts = self._save(df, F.lit(_Segment(0, batch_id, batch_id, 0).name), batch_id)
        segments = [_Segment(part, batch_id, batch_id, 0) for part in parts]
        self._written.update(segments)
        self._compact(parts, before=batch_id)
        return self._merged(segments)

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        parts: Iterable[int] | None = None,
    ) -> DataFrame:
        """Read the current table, or its previous state if ``before`` is the latest batch ID.

        ``matching`` contains key values to filter on before merging. If ``parts`` is given, only
        those partitions are listed and read.
        """
        if parts is None:
            parts = map(int, self._values("part", self.folder))
        return self._merged(
            [s for part in set(parts) for s in self._live(part, before)], matching
        )

    def parts_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values for ``df``."""
        return [part for (part,) in df.select(self.part).distinct().collect()]

    def _save(self, df: DataFrame, segment_name: Column, batch_id: int) -> list[int]:
        """Write one segment per partition and return the partitions written.

        Files are sorted by the first key column so that a filter on it skips most pages.
        """
        output_df = df.select(*self.schema.names, self.part.alias("part"))
        if self.is_parted:
            output_df = output_df.hint("rebalance", "part")
        observation = Observation()
        writer = (
            output_df.withColumns(
                {"piece": segment_name, "batch_id": F.lit(batch_id).cast("long")}
            )
            .observe(observation, F.collect_set("part").alias("parts"))
            .sortWithinPartitions("part", "piece", self.key[0])
            .write.partitionBy("part", "piece")
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder, mode="overwrite"
        )
        return observation.get["parts"]

    def _compact(self, parts: list[int], before: int) -> None:
        """Compact only segments from ``before`` the current batch, which may still be replayed."""
        plan: dict[_Segment, list[_Segment]] = {}
        for part in parts:
            live, sources, level = self._live(part, before), [], 0
            while (
                sum(segment.level == level for segment in live) + bool(sources)
                >= self.fan_in
            ):
                sources, level = [
                    segment for segment in live if segment.level <= level
                ], level + 1
            if sources:
                plan[_Segment(part, sources[0].first, sources[-1].last, level)] = (
                    sources
                )
        if not plan:
            return
        superseded = [segment for sources in plan.values() for segment in sources]
        names = F.create_map(
            *(F.lit(x) for target in plan for x in (target.part, target.name))
        )
        self._save(self._merged(superseded), names[F.col("part")], before - 1)
        for target in plan:
            files.write_text(self.spark, f"{self._path(target)}/_COMPLETE", "")
        for segment in self._written.intersection(superseded):
            file_system, location = files.resolve_path(self.spark, self._path(segment))
            file_system.delete(location, True)
        self._written = self._written.difference(superseded).union(plan)

    def _live(self, part: int, before: int | None) -> list[_Segment]:
        """List the segments of ``part`` not superseded by a completed compaction, oldest first."""
        names = self._values("piece", f"{self.folder}/part={part}")
        segments = (_Segment(part, *map(int, name.split("_"))) for name in names)
        live: list[_Segment] = []
        for seg in sorted(segments, key=lambda seg: (seg.first, -seg.last)):
            if (
                live
                and seg.last <= live[-1].last
                or before is not None
                and seg.last >= before
            ):
                continue
            if not seg.level or files.exists(
                self.spark, f"{self._path(seg)}/_COMPLETE"
            ):
                live.append(seg)
        return live

    def _merged(
        self, segments: list[_Segment], matching: DataFrame | None = None
    ) -> DataFrame:
        if not segments:
            return self.spark.createDataFrame([], self.schema).limit(0)
        file_schema = StructType([*self.schema, StructField("batch_id", LongType())])
        df = self.spark.read.schema(file_schema).parquet(*map(self._path, segments))
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
        if len(segments) > len({segment.part for segment in segments}):
            value_columns = [name for name in file_schema.names if name not in self.key]
            agg_exprs = (
                self.merge.get(name, _latest)(name).alias(name)
                for name in value_columns
            )
            df = df.groupBy(*self.key).agg(*agg_exprs)
        return df.select(*self.schema.names)

    def _path(self, segment: _Segment) -> str:
        return f"{self.folder}/part={segment.part}/piece={segment.name}"

    def _values(self, column: str, folder: str) -> list[str]:
        names = (name.partition("=") for name in files.list_names(self.spark, folder))
        return [value for name, _, value in names if name == column]


def _latest(column: str) -> Column:
    return F.max_by(column, "batch_id")
