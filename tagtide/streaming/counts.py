"""Streaming hashtag totals: the counts table, the published top 50 and the new tag registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.operators.mentions import explode_mentions, explode_tags
from tagtide.operators.posts import drop_nulls
from tagtide.operators.ranking import NUM_PUBLISHED_TAGS, top_tags
from tagtide.plans.workspace import Workspace
from tagtide.runtime import files
from tagtide.runtime.scratch import materialize
from tagtide.sinks.search_index import SearchIndex
from tagtide.sources.datasets import read_tweets, stream_feed
from tagtide.streaming.job import StreamJob
from tagtide.streaming.once import deduplicate_stream


class LiveCounts(StreamJob):
    """Tracks each tag's mention count and latest fetch time across all feed rows."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = self.table(
            "counts",
            key="hashtag string",
            values="count bigint, last_fetched_at timestamp",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            explode_mentions(stream, "fetched_at")
            .groupBy("hashtag")
            .agg(
                F.count("*").alias("count"),
                F.max("fetched_at").alias("last_fetched_at"),
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.write(batch, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class LiveIndex(StreamJob):
    """Publishes the top ``k`` tags by distinct post count, replacing the index after each batch.

    Counts never decrease, so any current top tag was in the top ``k`` of the batch that last
    updated it. Those tags are stored as candidates, so publishing never has to rank all tags.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int = NUM_PUBLISHED_TAGS):
        super().__init__(spark, folder)
        self.k = k
        self.index = SearchIndex(spark, f"{folder}/index")
        columns = {"key": "hashtag string", "values": "count bigint"}
        self.counts = self.table("counts", **columns, count=F.sum)
        self.contenders = self.table("contenders", **columns)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(explode_tags(drop_nulls(stream, "id"), "id"))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        deltas = self.counts.write(batch.groupBy("hashtag").count(), batch_id)
        updated_counts = self.counts.read(matching=deltas.select("hashtag"))
        self.contenders.write(top_tags(updated_counts, self.k), batch_id)
        self._publish()

    def result(self) -> DataFrame:
        if not files.exists(self.spark, self.index.folder):
            self._publish()
        return self.index.read().select("hashtag", "count")

    def _publish(self) -> None:
        self.index.replace(top_tags(self.contenders.read(), self.k))


class NewTagRegistry(StreamJob):
    """Records the earliest dated occurrence of each tag that is not in ``known_posts``."""

    def __init__(self, spark: SparkSession, folder: str, known_posts: DataFrame):
        super().__init__(spark, folder)
        self.known_posts = known_posts
        self.register = self.table(
            "register",
            key="hashtag string",
            values="first_seen timestamp, id string, user_name string",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        known_tags = materialize(explode_tags(self.known_posts).distinct())
        occurrence = F.struct(
            F.col("date").alias("first_seen"), "delivery_id", "id", "user_name"
        )
        return (
            explode_tags(drop_nulls(stream, "date"), occurrence.alias("use"))
            .groupBy("hashtag")
            .agg(F.min("use").alias("use"))
            .join(known_tags, "hashtag", "left_anti")
            .select("hashtag", "use.*")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.register.write(batch, batch_id)

    def result(self) -> DataFrame:
        return self.register.read()


def stream_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a counts table that is updated after each batch, and return it."""
    job = LiveCounts(spark, Workspace(spark).folder)
    return job.catch_up(stream_feed(spark, data_dir)).result()


def stream_top_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the published top 50, counting each post once even if it is refetched."""
    job = LiveIndex(spark, Workspace(spark).folder)
    return job.catch_up(stream_feed(spark, data_dir)).result()


def stream_new_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record feed hashtags that appear in no stored post, along with the first user of each."""
    job = NewTagRegistry(spark, Workspace(spark).folder, read_tweets(spark, data_dir))
    return job.catch_up(stream_feed(spark, data_dir)).result()
