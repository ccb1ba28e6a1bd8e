"""Discover the CSV exports to load, from a folder's manifest or from user-supplied paths."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.runtime import files
from tagtide.runtime.scratch import materialize, release
from tagtide.runtime.task_files import TaskFileSystem
from tagtide.sources.datasets import FILE_STREAM_OPTIONS
from tagtide.sources.listing import list_files

MANIFEST = "_announced/files"
MANIFEST_SCHEMA = "file_id bigint, file_name string, file string"

# A path, a sequence of paths, or a DataFrame with full paths in its ``input`` column.
Inputs = str | Sequence[str] | DataFrame

# Success markers and checksum files that Hadoop writes alongside the data files.
_METADATA_FILE_PATTERN = r"/(_SUCCESS|\.[^/]+\.crc)\z"


@dataclass(frozen=True)
class Landing:
    """A snapshot of export file metadata at listing time. File contents are not read.

    ``inventory`` has one row per file: ``file_id``, the sender's ``file_name``, its full path as
    ``file``, ``size_bytes``, and a ``status`` of ok, empty, missing or hidden. Only ok files are
    loaded. ``unmet`` lists each ``input`` that matched no loadable file, with its ``status``.
    """

    spark: SparkSession
    inventory: DataFrame
    unmet: DataFrame
    has_manifest: bool

    @classmethod
    def open(cls, spark: SparkSession, inputs: Inputs, hiding: str = ".") -> Landing:
        """List the files matching the given files, folders and globs, deduplicated by path.

        A single folder with a manifest is validated against it, and unlisted files are ignored.
        Otherwise, unless explicitly specified, a file is hidden if its name or that of an
        intermediate folder starts with a character in ``hiding``, as with incomplete uploads.
        """
        if isinstance(inputs, str):
            if files.exists(spark, f"{inputs}/{MANIFEST}"):
                return cls._announced(spark, files.qualify_path(spark, inputs))
            inputs = [inputs]
        inputs_df = (
            inputs if isinstance(inputs, DataFrame) else _inputs_to_df(spark, inputs)
        )
        base_path = F.regexp_replace("input", r"(?s)/[^/]*[*?\[].*", "")
        is_hidden = F.substr("file", F.length(base_path) + 1).rlike(f"/[{hiding}]")
        matched_files = materialize(
            list_files(inputs_df)
            .filter(~F.col("file").rlike(_METADATA_FILE_PATTERN))
            .withColumn("status", F.when(is_hidden, "hidden").otherwise(_file_status()))
        )
        relative_path = F.replace("file", F.concat("input", F.lit("/")))
        inventory = matched_files.groupBy("file").agg(
            F.xxhash64("file").alias("file_id"),
            F.min(relative_path).alias("file_name"),
            F.max("size_bytes").alias("size_bytes"),
            F.max("status").alias("status"),
        )
        unmatched_df = (
            inputs_df.select("input")
            .unionByName(
                matched_files.select("input", "status"), allowMissingColumns=True
            )
            .groupBy("input")
            .agg(F.coalesce(F.max("status"), F.lit("missing")).alias("status"))
            .filter("status != 'ok'")
        )
        landing = cls(
            spark, materialize(inventory), materialize(unmatched_df), has_manifest=False
        )
        release(matched_files)
        return landing

    @classmethod
    def _announced(cls, spark: SparkSession, folder: str) -> Landing:
        manifest = spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/{MANIFEST}")
        inventory = (
            manifest.withColumn("file", F.concat(F.lit(f"{folder}/"), "file"))
            .join(
                list_files(_inputs_to_df(spark, [folder])).hint("merge"), "file", "left"
            )
            .withColumn("status", _file_status())
        )
        unmatched_df = inventory.select("input", "status").limit(0)
        return cls(
            spark, materialize(inventory.drop("input")), unmatched_df, has_manifest=True
        )

    @property
    def readable(self) -> DataFrame:
        """The inventory filtered to loadable files."""
        return self.inventory.filter("status = 'ok'")

    def without(self, excluded_files: DataFrame) -> Landing:
        """Return a copy without the files whose ``file_id`` is in ``excluded_files``."""
        remaining_files = self.inventory.join(excluded_files, "file_id", "left_anti")
        return replace(self, inventory=materialize(remaining_files))


def stream_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``file`` and ``size_bytes`` for files arriving under ``folder`` without opening them.

    Spark's file source ignores names that start with a dot or an underscore.
    """
    files_df = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(recursiveFileLookup=True, **FILE_STREAM_OPTIONS)
        .load(folder)
    )
    normalized_path = F.regexp_replace("path", r"^(\w+):///", "$1:/")
    return files_df.select(
        normalized_path.alias("file"), F.col("length").alias("size_bytes")
    )


def land_exports(export_files: DataFrame, folder: str) -> None:
    """Write exports stored as table rows to a new landing folder, along with a manifest."""
    files_df = export_files.select(
        "file_id",
        "file_name",
        F.format_string("export-%d.csv", "file_id").alias("file"),
        "content",
    )
    write_files(files_df, folder).write.json(f"{folder}/{MANIFEST}")


def write_files(df: DataFrame, folder: str) -> DataFrame:
    """Lazily write each row's ``content`` to its ``file`` under ``folder``.

    Returns ``df`` without ``content``; the files are written when that result is evaluated.
    Executors write the files byte for byte, which Spark's text writer cannot do.
    """
    root = files.qualify_path(df.sparkSession, folder)

    def write_batches(batches):
        store = TaskFileSystem()
        for batch in batches:
            for name, content in zip(batch["file"].to_pylist(), batch["content"]):
                if content.is_valid:
                    store.write(f"{root}/{name}", content.as_buffer())
            yield batch.drop_columns("content")

    return df.mapInArrow(write_batches, df.drop("content").schema)


def _inputs_to_df(spark: SparkSession, inputs: Sequence[str]) -> DataFrame:
    paths = F.lit([files.qualify_path(spark, path) for path in inputs]).cast(
        "array<string>"
    )
    return spark.range(1, numPartitions=1).select(F.explode(paths).alias("input"))


def _file_status() -> Column:
    size = F.col("size_bytes")
    return F.when(size.isNull(), "missing").when(size == 0, "empty").otherwise("ok")
