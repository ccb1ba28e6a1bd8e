"""Streaming views that track individual posts: latest engagement counts and retweet links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.dates import (
    DAY,
    period_number,
    seconds_between,
    is_within_seconds,
)
from tagtide.functions.numbers import total
from tagtide.functions.tags import tag_set
from tagtide.functions.text import build_retweet_text
from tagtide.operators.posts import drop_nulls, get_latest_fetches, exclude_retweets
from tagtide.operators.watchlist import with_topics
from tagtide.plans.workspace import Workspace
from tagtide.sources.datasets import read_tracked_tags, stream_feed
from tagtide.streaming.job import StreamJob


class TopicEngagement(StreamJob):
    """Totals original posts, retweets and likes per tracked topic, using each post's latest fetch.

    Streaming state tracks the latest fetch. Each batch adds the new versions of its posts to the
    totals and retracts the previous versions, reading only the hash buckets that contain its own
    ids. The number of ``buckets`` must stay the same across restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tracked_tags: DataFrame,
        buckets: int = 32,
    ):
        super().__init__(spark, folder)
        self.tracked_tags = tracked_tags
        self.posts = self.table(
            "posts",
            key="id string",
            values="tags array<string>, is_retweet boolean, retweets bigint, favorites bigint",
            part=F.pmod(F.xxhash64("id"), F.lit(buckets)),
        )
        self.totals = self.table(
            "totals",
            key="topic string",
            values="posts bigint, retweets bigint, favorites bigint",
            posts=F.sum,
            retweets=F.sum,
            favorites=F.sum,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        tagged = stream.withColumn("tags", tag_set())
        return get_latest_fetches(
            tagged, ["tags", "is_retweet", "retweets", "favorites"]
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        current = self.posts.write(batch, batch_id)
        previous = self.posts.read(
            batch_id, current.select("id"), self.posts.parts_of(current)
        )
        signed = current.withColumn("sign", F.lit(1)).union(
            previous.withColumn("sign", F.lit(-1))
        )
        deltas = (
            with_topics(exclude_retweets(signed), self.tracked_tags)
            .withColumn("topic", F.explode("topics"))
            .groupBy("topic")
            .agg(
                total("sign").alias("posts"),
                total(F.col("sign") * F.col("retweets")).alias("retweets"),
                total(F.col("sign") * F.col("favorites")).alias("favorites"),
            )
        )
        self.totals.write(deltas, batch_id)

    def result(self) -> DataFrame:
        topics = self.tracked_tags.select("topic").distinct()
        return topics.join(self.totals.read(), "topic", "left").fillna(0)


class RetweetLinks(StreamJob):
    """Links each retweet to the originals it quotes in full that were posted up to a day earlier.

    Either side can arrive arbitrarily late, so both are stored in a table, keyed by a digest of
    the retweet text. Each batch is joined to the same and adjacent day partitions. Unlike a
    stream-stream join, this join is split across tasks when a post has millions of retweets.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.sides = self.table(
            "sides",
            key="digest binary, day bigint, is_retweet boolean, id string, date timestamp",
            part=F.col("day"),
        )
        self.links = self.table(
            "links",
            key="retweet_id string, original_id string",
            values="delay_seconds bigint",
            delay_seconds=F.min,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        retweet_text = F.when(F.col("is_retweet"), F.col("text")).otherwise(
            build_retweet_text()
        )
        valid_posts = drop_nulls(stream, "id", "date", "text", "is_retweet")
        return valid_posts.filter(
            F.col("is_retweet") | F.isnotnull("user_name")
        ).select(
            period_number("date", DAY).alias("day"),
            F.unhex(F.sha2(retweet_text, 256)).alias("digest"),
            "is_retweet",
            "id",
            "date",
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        incoming = self.sides.write(batch.distinct(), batch_id)
        days = {
            day + offset
            for day in self.sides.parts_of(incoming)
            for offset in (-1, 0, 1)
        }
        existing = self.sides.read(before=batch_id, parts=days)
        matches = _join_retweets_to_originals(
            incoming, incoming.unionByName(existing)
        ).union(_join_retweets_to_originals(existing, incoming))
        min_delay = F.min("delay_seconds").alias("delay_seconds")
        self.links.write(
            matches.groupBy("retweet_id", "original_id").agg(min_delay), batch_id
        )

    def result(self) -> DataFrame:
        return self.links.read()


def _join_retweets_to_originals(
    retweet_side: DataFrame, original_side: DataFrame
) -> DataFrame:
    """Join retweets on one side to originals on the other that were posted up to a day earlier."""
    day = F.col("day")
    retweets = retweet_side.filter("is_retweet").select(
        "digest",
        "day",
        F.col("id").alias("retweet_id"),
        F.col("date").alias("repeated"),
    )
    originals = exclude_retweets(original_side).select(
        "digest",
        F.explode(F.array(day, day + 1)).alias("day"),
        F.col("id").alias("original_id"),
        F.col("date").alias("posted"),
    )
    delay = seconds_between("posted", "repeated").alias("delay_seconds")
    return (
        retweets.join(originals, ["digest", "day"])
        .filter(
            (F.col("posted") <= F.col("repeated"))
            & is_within_seconds("posted", "repeated", DAY)
        )
        .select("retweet_id", "original_id", delay)
    )


def stream_topic_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain post, retweet and like totals per tracked brand as posts are refetched."""
    job = TopicEngagement(
        spark, Workspace(spark).folder, read_tracked_tags(spark, data_dir)
    )
    return job.catch_up(stream_feed(spark, data_dir)).result()


def stream_retweet_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link retweets to their original posts, regardless of arrival order."""
    job = RetweetLinks(spark, Workspace(spark).folder)
    return job.catch_up(stream_feed(spark, data_dir)).result()
