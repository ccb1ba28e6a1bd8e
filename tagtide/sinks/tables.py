"""Parquet catalog tables, partitioned by day and clustered by a single key."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tagtide import schemas
from tagtide.functions.dates import utc_day
from tagtide.runtime import files
from tagtide.runtime.session import session_settings

# Each day partition needs a file regardless of row count, so even small writes should use all cores.
_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}

# Sizes the Bloom filter on the clustering key, which Parquet adds when a dictionary overflows.
_KEYS_PER_ROW_GROUP = 200_000

_NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_CONCURRENT_DAYS = 8

# Sidecar metadata file in the table directory. It is deleted when the table's data is replaced.
NOTE_FILE = "_NOTE"


@dataclass(frozen=True)
class TableLayout:
    """Schema, partitioning and clustering of a table.

    - ``schema``: a write fails if a non-nullable column contains a null.
    - ``day``: the partition column, derived as the UTC date of the timestamp column ``day_of``.
      If ``day_of`` is None, the input must supply it.
    - ``subpartitions``: columns of ``schema`` that further partition each day.
    - ``optional``: columns that default to null when missing from the input.
    - ``day_per_write``: whether a write normally targets a single day, which should then be
      distributed across all tasks.
    """

    name: str
    schema: StructType
    day: str
    day_of: str | None
    cluster_by: str
    subpartitions: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    day_per_write: bool = False


# last_change is null for bulk-loaded posts; incremental loads set it to inserted or updated.
TWEETS = TableLayout(
    name="tweets",
    schema=StructType([*schemas.POST.fields, StructField("last_change", StringType())]),
    day="tweet_day",
    day_of="date",
    cluster_by="user_name",
    optional=("last_change",),
)
COUNTS = TableLayout(
    name="hashtag_counts",
    schema=schemas.TAG_COUNT,
    day="run_day",
    day_of="timestamp",
    cluster_by="hashtag",
    day_per_write=True,
)


def is_in_days(day: Column, days: Iterable[date | None]) -> Column:
    """Return whether ``day`` is in ``days``, where a None entry matches null days."""
    unique_days = set(days)
    matches_date = day.isin(sorted(unique_days - {None}))
    return matches_date | day.isNull() if None in unique_days else matches_date


def stored_file() -> Column:
    """Return a hash of each row's source file path, aliased as ``stored_file``.

    Including it in a join key bounds the rows per key that reach a task, even with heavy skew.
    """
    return F.xxhash64("_metadata.file_path").alias("stored_file")


@dataclass(frozen=True)
class Database:
    """A catalog database, stored in the session's warehouse unless ``location`` is set."""

    spark: SparkSession
    name: str
    location: str | None = None

    def table(self, layout: TableLayout) -> Table:
        """Return a table, creating it and the database if needed. Existing data is preserved."""
        catalog = self.spark.catalog
        location = self.location and files.qualify_path(self.spark, self.location)
        location_clause = " LOCATION :location" if location else ""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name){location_clause}",
            args={"name": self.name, "location": location},
        )
        folder = files.from_uri(self.spark, catalog.getDatabase(self.name).locationUri)
        table = Table(
            self.spark, f"{self.name}.{layout.name}", f"{folder}/{layout.name}", layout
        )
        if not catalog.tableExists(table.name):
            table.register()
        return table


@dataclass(frozen=True)
class Table:
    """A catalog table, obtained from :meth:`Database.table`. Concurrent writers are unsupported."""

    spark: SparkSession
    name: str
    location: str
    layout: TableLayout

    @property
    def journal_path(self) -> str:
        """Path of the journal where :mod:`tagtide.sinks.rewrite` records an in-progress rewrite."""
        return f"{self.location}.journal.json"

    def register(self) -> None:
        """Register the table, recovering partitions left by a session whose catalog was lost."""
        layout = self.layout
        location_existed = files.exists(self.spark, self.location)
        files.make_folder(self.spark, self.location)
        columns = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" for f in self._fields()
        )
        options = ", ".join(
            f"'{key}' = '{value}'" for key, value in self._options().items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns}) USING parquet "
            f"OPTIONS ({options}) "
            f"PARTITIONED BY ({', '.join([layout.day, *layout.subpartitions])}) "
            "LOCATION :location",
            args={"name": self.name, "location": self.location},
        )
        if location_existed:
            self.spark.catalog.recoverPartitions(self.name)

    def read(self) -> DataFrame:
        """Read the full table, including the day partition column."""
        return self.spark.table(self.name)

    def read_range(self, start_day: date, end_day: date) -> DataFrame:
        """Read ``start_day`` through ``end_day`` inclusive, pruning all other partitions."""
        return self.read().filter(F.col(self.layout.day).between(start_day, end_day))

    def read_days(self, days: Iterable[date | None]) -> DataFrame:
        """Read the given ``days``, pruning all other partitions."""
        return self.read().filter(is_in_days(F.col(self.layout.day), days))

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files in the corresponding day partitions."""
        self._insert(f"INTO {self._quoted_name()}", self._arranged(df))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, superseding any unfinished rewrite."""
        self.overwrite(df, whole_table=True)
        if files.exists(self.spark, self.journal_path):
            files.write_text(self.spark, self.journal_path, "")

    def overwrite(self, df: DataFrame, whole_table: bool) -> None:
        """Overwrite all partitions (static mode) or only those present in ``df`` (dynamic mode)."""
        mode = "static" if whole_table else "dynamic"
        self._insert(self._overwriting(mode), self._arranged(df))

    def truncate(self) -> None:
        """Delete all rows from the table."""
        self.replace(self._no_rows())

    def clear(self, days: Iterable[date | None] | None) -> None:
        """Empty the partitions for ``days``, or all partitions if ``days`` is None."""
        empty_df = self._no_rows()
        if days is None:
            self._insert(self._overwriting("static"), empty_df)
            return

        def clear_day(day: date | None) -> None:
            folder = f"{self.location}/{self.layout.day}={day or _NULL_PARTITION}"
            # An empty partitioned write creates no files, whereas an unpartitioned one would.
            writer = empty_df.write.partitionBy(self.layout.day).options(
                **_NO_SUCCESS_MARKER
            )
            writer.option("partitionOverwriteMode", "static").parquet(
                folder, mode="overwrite"
            )

        with ThreadPoolExecutor(_MAX_CONCURRENT_DAYS) as pool:
            list(pool.map(clear_day, days))
        self.spark.catalog.refreshTable(self.name)

    def write_aside(self, df: DataFrame, staging_path: str) -> None:
        """Write ``df`` to a new staging directory using the table's layout and options."""
        writer = self._arranged(df).write.options(
            **self._options(), **_NO_SUCCESS_MARKER
        )
        with session_settings(self.spark, _WRITE_SETTINGS):
            writer.partitionBy(self.layout.day, *self.layout.subpartitions).parquet(
                staging_path
            )

    def move_in(self, staging_path: str) -> None:
        """Move the files staged by :meth:`write_aside` into the table without reading them."""
        files.merge_folder(self.spark, staging_path, self.location)
        self.spark.catalog.recoverPartitions(self.name)

    def read_note(self) -> str:
        """Read the sidecar metadata, which is empty if the table has since been replaced."""
        return files.read_text(self.spark, f"{self.location}/{NOTE_FILE}")

    def write_note(self, note: str) -> None:
        """Write sidecar metadata that persists until the table is replaced."""
        files.write_text(self.spark, f"{self.location}/{NOTE_FILE}", note)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema, enforcing non-null constraints."""
        if self.layout.day_of:
            df = df.withColumn(self.layout.day, utc_day(self.layout.day_of))
        missing_columns = set(self.layout.optional) - set(df.columns)
        df = df.withColumns({name: F.lit(None) for name in missing_columns})

        def conform_column(field: StructField) -> Column:
            value = F.col(field.name).cast(field.dataType)
            if not field.nullable:
                value = F.coalesce(
                    value, F.raise_error(f"{self.name}.{field.name} cannot be null")
                )
            return value.alias(field.name)

        return df.select(*map(conform_column, self._fields()))

    def _options(self) -> dict[str, str]:
        return {
            f"parquet.bloom.filter.enabled#{self.layout.cluster_by}": "true",
            f"parquet.bloom.filter.expected.ndv#{self.layout.cluster_by}": str(
                _KEYS_PER_ROW_GROUP
            ),
        }

    def _fields(self) -> list[StructField]:
        layout = self.layout
        return [
            *(
                field
                for field in layout.schema
                if field.name not in layout.subpartitions
            ),
            StructField(layout.day, DateType()),
            *(layout.schema[name] for name in layout.subpartitions),
        ]

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Range-partition and sort ``df`` by the partition columns and clustering key.

        Key ranges of a day's files then overlap only at their boundaries, so a key lookup opens few
        files. The last two range expressions act as salts, letting a hot key, and even duplicate
        rows, span multiple partitions.
        """
        layout = self.layout
        sort_columns = [layout.day, *layout.subpartitions, layout.cluster_by]
        return (
            self.conform(df)
            .withColumn("source_task", F.spark_partition_id())
            .repartitionByRange(
                *sort_columns, F.xxhash64(layout.schema.names[0]), "source_task"
            )
            .drop("source_task")
            .sortWithinPartitions(*sort_columns)
        )

    def _no_rows(self) -> DataFrame:
        return self.spark.createDataFrame([], StructType(self._fields())).limit(0)

    def _quoted_name(self) -> str:
        return ".".join(f"`{part}`" for part in self.name.split("."))

    def _overwriting(self, mode: str) -> str:
        """Build the OVERWRITE clause for the given partition overwrite mode.

        The mode is set per statement because another thread could change a session setting.
        """
        return f"OVERWRITE {self._quoted_name()} WITH ('partitionOverwriteMode' = '{mode}')"

    def _insert(self, target_clause: str, df: DataFrame) -> None:
        with session_settings(self.spark, _WRITE_SETTINGS):
            self.spark.sql(f"INSERT {target_clause} SELECT * FROM {{rows}}", rows=df)
