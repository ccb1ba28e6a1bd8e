"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tagtide.runtime import files
from tagtide.runtime.session import session_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Generated code differs between loop iterations only by stage ID, so omitting the ID from class
# names lets Spark compile it once. Skewed joins are split even at the cost of an extra shuffle.
# Shuffle files are never reread once a table is written, so they are cleaned up immediately.
_COMPUTE_SETTINGS = {
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Each task writes one file per bucket it has rows for. Above this many buckets, repartition first.
_MAX_FILES_PER_TASK = 64

_application_folders: dict[str, str] = {}
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all nodes. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the application's scratch folder, which is deleted on exit."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = f"{shared_folder(spark).rstrip('/')}/tagtide-{uuid.uuid4().hex}"
        fs, hadoop_path = files.resolve_path(spark, folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _application_folders[app_id] = folder
    return f"{_application_folders[app_id]}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back, so they are computed only once.

    This truncates lineage like a checkpoint. A table also enables column pruning and gives Spark
    accurate size statistics, so it is broadcast in a join only when it is actually small.
    """
    path = scratch_path(rows.sparkSession)
    table = _through_table(rows, path, rows.sparkSession)
    _table_paths[table] = path
    return table


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate the named aggregates over them in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    table, metrics = materialize_with_metrics(rows, rows_written=F.count("*"))
    return table, metrics["rows_written"]


def materialize_bucketed(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize ``rows`` bucketed by ``key`` for shuffle-free grouping and co-bucketed joins."""
    spark = rows.sparkSession
    fs, hadoop_path = files.resolve_path(spark, scratch_path(spark))
    path = fs.makeQualified(hadoop_path).toString()
    if num_buckets > _MAX_FILES_PER_TASK:
        rows = rows.repartition(num_buckets, key)
    # Bucketing needs a catalog table. It is external, so its files and DataFrame survive the drop.
    table_name = f"tagtide_scratch_{uuid.uuid4().hex}"
    try:
        with session_settings(spark, _COMPUTE_SETTINGS):
            rows.write.bucketBy(num_buckets, key).saveAsTable(
                table_name, format="parquet", path=path
            )
        table = spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    _table_paths[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete the files of materialized tables that will not be read again.

    Only the exact DataFrame objects returned by this module are tracked; others are ignored.
    """
    for table in tables:
        if path := _table_paths.pop(table, None):
            fs, hadoop_path = files.resolve_path(table.sparkSession, path)
            fs.delete(hadoop_path, True)


@contextmanager
def staged(rows: DataFrame, reader: SparkSession | None = None) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of the ``with`` block, then delete the files.

    The data is read back in the ``reader`` session, which defaults to the session of ``rows``.
    """
    path = scratch_path(rows.sparkSession)
    fs, hadoop_path = files.resolve_path(rows.sparkSession, path)
    try:
        yield _through_table(rows, path, reader or rows.sparkSession)
    finally:
        fs.delete(hadoop_path, True)


def _through_table(rows: DataFrame, path: str, reader: SparkSession) -> DataFrame:
    with session_settings(rows.sparkSession, _COMPUTE_SETTINGS):
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(path)
    return reader.read.schema(rows.schema).parquet(path)
