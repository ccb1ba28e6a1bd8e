"""Base class for streaming jobs: query startup, backlog processing and checkpoint recovery."""

import json
from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagtide.runtime import files
from tagtide.runtime.session import session_settings
from tagtide.streaming.batch_table import BatchTable, Merge

# State grows with the number of tags and posts seen, so keep it on disk instead of on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Spark lists a batch's files with one task per file, capped by this setting.
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables under one ``folder``.

    A job created with the same folder resumes from the checkpoint. Spark then replays the
    in-flight batch with the same id and rows, so :meth:`store` must be idempotent: it must
    overwrite that batch's earlier output rather than append to it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations emit only the rows a batch updated."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`prepare` output, reading ``batch`` only once."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last stored batch."""

    def stream_id(self) -> str:
        """Return the query id that Spark assigned on first start, which persists across restarts."""
        return json.loads(
            files.read_text(self.spark, f"{self.folder}/checkpoint/metadata")
        )["id"]

    def table(
        self,
        name: str,
        key: str,
        values: str = "",
        part: Column | None = None,
        **merge: Merge,
    ) -> BatchTable:
        """Return a table in the job's folder; see :class:`BatchTable` for the arguments."""
        return BatchTable(self.spark, f"{self.folder}/{name}", key, values, merge, part)

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. "1 minute"), else availableNow."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        cores = self.spark.sparkContext.defaultParallelism
        defaults = {**_STATE_SETTINGS, _LISTING_TASKS: str(cores)}
        unset_conf = {
            key: defaults[key] for key in defaults if not self.spark.conf.get(key, None)
        }
        with session_settings(self.spark, unset_conf):
            return (
                self.prepare(stream)
                .writeStream.outputMode("update")
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .foreachBatch(self.store)
                .start()
            )

    def catch_up(self, stream: DataFrame) -> Self:
        """Process all currently available input, then stop."""
        query = self.start(stream)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self
