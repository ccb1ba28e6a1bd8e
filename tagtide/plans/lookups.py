"""Lookup queries that use partitioning and clustering to avoid full table scans."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tagtide.functions import tags
from tagtide.functions.numbers import null_to_zero
from tagtide.operators.mentions import explode_labelled, explode_mentions
from tagtide.operators.watchlist import collect_topic_map, normalize_watchlist
from tagtide.plans.publishing import build_timestamped_counts
from tagtide.plans.workspace import RUN_TIME, Workspace
from tagtide.schemas import POST, POST_COLUMNS
from tagtide.sinks.tables import COUNTS, TWEETS, TableLayout, Table
from tagtide.sources.datasets import read_tracked_tags, read_tweets

# Lookup parameters for the built-in jobs.
REPORT_DAYS = (date(2021, 3, 1), date(2021, 3, 7))
REPORT_AUTHOR = "slotwatch_qx"

MENTIONS = TableLayout(
    name="tag_mentions",
    schema=StructType(
        [
            POST["id"],
            POST["user_name"],
            POST["date"],
            StructField("origin", StringType()),
            StructField("ordinal", IntegerType()),
            StructField("hashtag", StringType()),
        ]
    ),
    day="tweet_day",
    day_of="date",
    cluster_by="hashtag",
)


def count_tags_in_range(tweets: Table, start_date: date, end_date: date) -> DataFrame:
    """Count each tag's mentions and distinct days of use from ``start_date`` to ``end_date``."""
    mentions = explode_mentions(tweets.read_range(start_date, end_date), "tweet_day")
    return mentions.groupBy("hashtag").agg(
        F.count("*").alias("count"),
        F.count_distinct("tweet_day").cast("int").alias("days"),
    )


def get_posts_by_author(tweets: Table, author: str) -> DataFrame:
    """Return all stored rows whose ``user_name`` exactly matches ``author``."""
    return tweets.read().filter(F.col("user_name") == author).select(*POST_COLUMNS)


def get_watchlist_counts(counts: Table, tracked_tags: DataFrame) -> DataFrame:
    """Return the stored count for each (topic, tag) pair on the watchlist, defaulting to 0."""
    stored_counts = counts.read()
    if (topic_map := collect_topic_map(tracked_tags)) is not None:
        stored_counts = stored_counts.filter(F.col("hashtag").isin(list(topic_map)))
    joined = normalize_watchlist(tracked_tags).join(stored_counts, "hashtag", "left")
    return joined.select("topic", "hashtag", null_to_zero("count").alias("count"))


def build_mention_rows(posts: DataFrame) -> DataFrame:
    """Return one row per mention, with its post, ``origin`` and position within that origin."""
    by_origin = {"list": tags.list_mentions(), "text": tags.text_mentions()}
    mentions = explode_labelled(posts, by_origin, "id", "user_name", "date")
    return mentions.withColumnRenamed("label", "origin")


def day_range_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the posts partitioned by day, then count one week's hashtags with partition pruning."""
    tweets = Workspace(spark).stored(TWEETS, read_tweets(spark, data_dir))
    return count_tags_in_range(tweets, *REPORT_DAYS)


def author_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the posts clustered by author, then look up one author's posts."""
    return get_posts_by_author(
        Workspace(spark).stored(TWEETS, read_tweets(spark, data_dir)), REPORT_AUTHOR
    )


def tracked_tag_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the counts clustered by hashtag, then look up the watchlist tags."""
    counts = Workspace(spark).stored(
        COUNTS, build_timestamped_counts(read_tweets(spark, data_dir), RUN_TIME)
    )
    return get_watchlist_counts(counts, read_tracked_tags(spark, data_dir))


def tag_mentions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every mention with its post, for drilling down from a count, and return the table."""
    table = Workspace(spark).stored(
        MENTIONS, build_mention_rows(read_tweets(spark, data_dir))
    )
    return table.read().drop("tweet_day")
