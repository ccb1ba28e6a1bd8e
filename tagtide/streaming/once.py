"""Stream deduplication that handles any number of arbitrarily late duplicates.

Spark's ``dropDuplicates`` shuffles every duplicate of a row to the same task, and can only evict
state with a watermark, which drops late rows. Both approaches here combine duplicates before the
shuffle, and neither ever drops a new row.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.dates import DAY, period_number
from tagtide.runtime.scratch import staged
from tagtide.streaming.job import StreamJob


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row in the first batch that contains it. State is never evicted."""
    timestamped = stream.withColumn("batch_time", F.current_timestamp())
    is_new = F.min("batch_time") == F.max("batch_time")
    flagged = timestamped.groupBy(*stream.columns).agg(is_new.alias("is_new"))
    return flagged.filter("is_new").drop("is_new")


class DeduplicatedFeedJob(StreamJob):
    """Deduplicates feed deliveries. :meth:`prepare` must keep ``delivery_id`` and ``fetched_at``.

    Seen ids are stored in a table. A duplicate has the same fetch time as its original, so a batch
    reads only the partitions for its own fetch days, however long the stream has been running.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = self.table(
            "seen", key="delivery_id bigint, fetch_day bigint", part=F.col("fetch_day")
        )

    @abstractmethod
    def store_new(self, deliveries: DataFrame, batch_id: int) -> None:
        """Like :meth:`store`, but receives only distinct deliveries not seen in earlier batches."""

    def store(self, batch: DataFrame, batch_id: int) -> None:
        deduplicated = batch.distinct().withColumn(
            "fetch_day", period_number("fetched_at", DAY)
        )
        with staged(deduplicated, self.spark) as deliveries:
            seen_ids = self.seen.read(
                before=batch_id, parts=self.seen.parts_of(deliveries)
            )
            new_deliveries = deliveries.join(seen_ids, "delivery_id", "left_anti")
            self.seen.write(new_deliveries, batch_id)
            self.store_new(new_deliveries, batch_id)
