"""Incremental updates to stored tables from the collector's feed.

Every job is idempotent: replaying a feed or retrying after an interruption has no effect beyond
the first complete run.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tagtide.functions import tags
from tagtide.functions.dates import timestamp_literal, utc_day
from tagtide.functions.numbers import total
from tagtide.operators.mentions import count_daily_mentions, explode_mentions
from tagtide.operators.posts import get_earliest_fetches, drop_nulls, get_latest_fetches
from tagtide.plans.workspace import RUN_TIME, Workspace
from tagtide.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    staged,
)
from tagtide.schemas import DELIVERY, POST, POST_COLUMNS, TAG_COUNT
from tagtide.sinks.rewrite import Replacement, recover_rewrite, rewrite_atomically
from tagtide.sinks.tables import COUNTS, TWEETS, Database, TableLayout, stored_file
from tagtide.sources.datasets import read_feed, read_tweets

DELIVERIES_WITHOUT_ID = TableLayout(
    name="deliveries_without_id",
    schema=DELIVERY,
    day="fetch_day",
    day_of="fetched_at",
    cluster_by="delivery_id",
)
DAILY_COUNTS = TableLayout(
    name="daily_hashtag_counts",
    schema=StructType([TAG_COUNT["hashtag"], TAG_COUNT["count"]]),
    day="tweet_day",
    day_of=None,
    cluster_by="hashtag",
)


def _ledger_layout(name: str, *fields: StructField) -> TableLayout:
    """Build the layout of a ledger that tracks counted posts by id, with one partition per run."""
    return TableLayout(
        name=name,
        schema=StructType([POST["id"], *fields, StructField("run_id", StringType())]),
        day="run_day",
        day_of=None,
        cluster_by="id",
        subpartitions=("run_id",),
        day_per_write=True,
    )


_LEDGER_SYNC_NOTE = "These counts are those of the ledger."

COUNTED_IDS_LEDGER = _ledger_layout("counted_ids")
COUNTED_MENTIONS_LEDGER = _ledger_layout(
    "counted_mentions",
    StructField("mentions", ArrayType(StringType())),
    StructField("times", LongType()),
)


def quarantine_without_id(database: Database, feed: DataFrame) -> None:
    """Quarantine deliveries with a null post id for later inspection, skipping duplicates."""
    quarantine = database.table(DELIVERIES_WITHOUT_ID)
    null_id_rows = feed.filter(F.isnull("id")).distinct()
    quarantine.append(null_id_rows.join(quarantine.read(), "delivery_id", "left_anti"))


def append_new_posts(database: Database, feed: DataFrame) -> None:
    """Append the earliest fetch of each new id to the tweets table, leaving existing files as is."""
    tweets = database.table(TWEETS)
    recover_rewrite(tweets)
    quarantine_without_id(database, feed)
    stored_ids = drop_nulls(tweets.read(), "id").select("id").distinct()
    new_posts = get_earliest_fetches(feed).join(stored_ids, "id", "left_anti")
    tweets.append(new_posts.withColumn("last_change", F.lit("inserted")))


def upsert_posts(database: Database, feed: DataFrame) -> None:
    """Upsert the latest fetch of each id into the tweets table, replacing all rows with that id.

    Only day partitions that lose or gain a row are rewritten. Stored rows are joined on both id
    and file to avoid skew from duplicate or null ids.
    """
    tweets = database.table(TWEETS)
    recover_rewrite(tweets)
    quarantine_without_id(database, feed)
    latest = materialize(get_latest_fetches(feed))
    locations = (
        drop_nulls(tweets.read(), "id")
        .select("id", "tweet_day", stored_file())
        .distinct()
    )
    outdated = materialize(locations.join(latest.select("id"), "id", "left_semi"))
    affected_days = (
        outdated.select("tweet_day").union(latest.select(utc_day("date"))).distinct()
    )
    days = [row.tweet_day for row in affected_days.collect()]

    matched_ids = outdated.select(
        "id", F.lit("updated").alias("last_change")
    ).distinct()
    incoming = latest.join(matched_ids, "id", "left").fillna(
        {"last_change": "inserted"}
    )
    unchanged = drop_outdated_rows(tweets.read_days(days), outdated).select(
        *incoming.columns
    )
    rewrite_atomically(Replacement(tweets, unchanged.unionByName(incoming), days))
    release(latest, outdated)


def drop_outdated_rows(stored: DataFrame, outdated: DataFrame) -> DataFrame:
    """Drop the rows of a table scan that match ``outdated`` on ``id`` and ``stored_file``."""
    return stored.select("*", stored_file()).join(
        outdated, ["id", "stored_file"], "left_anti"
    )


class RunningCounts:
    """Maintains the counts table incrementally from changed posts.

    A ledger records the mentions that each post id contributes, with a negative ``times`` for
    retractions. The counts and ledger are updated atomically, so replaying a feed is a no-op. If
    another job has overwritten the counts in the meantime, the ledger is first rebuilt from the
    stored posts.
    """

    def __init__(self, database: Database):
        self.database = database
        self.counts = database.table(COUNTS)
        self.ledger = database.table(COUNTED_MENTIONS_LEDGER)

    def rebuild(self, posts: DataFrame, run_time: datetime) -> None:
        """Fully recompute the counts and ledger from ``posts``."""
        with self._new_ledger(posts, run_time) as counts:
            self.counts.replace(
                counts.withColumn("timestamp", timestamp_literal(run_time))
            )

    def apply(self, feed: DataFrame, run_time: datetime) -> DataFrame:
        """Update the counts from the latest fetch of each id, deleting tags that fall to 0.

        Returns one row per old or new tag, where ``old_count - removed + added = count``.
        """
        recover_rewrite(self.counts, self.ledger)
        if self.counts.read_note() != _LEDGER_SYNC_NOTE:
            self._adopt_stored_counts(run_time)
        latest = materialize(get_latest_fetches(feed, ["text", "hashtags"]))
        prior_entries = self.ledger.read().join(latest.select("id"), "id", "left_semi")
        removed = _explode_ledger_mentions(prior_entries).withColumnRenamed(
            "times", "removed"
        )
        added = explode_mentions(latest, "id", F.lit(1).alias("added"))
        delta = F.col("added") - F.col("removed")
        per_post, metrics = materialize_with_metrics(
            _sum_by(["id", "hashtag"], removed, added), changes=F.count_if(delta != 0)
        )
        old_counts = self.counts.read().select(
            "hashtag", F.col("count").alias("old_count")
        )
        per_tag = _sum_by(["hashtag"], old_counts, per_post.drop("id"))
        report = materialize(per_tag.withColumn("count", F.col("old_count") + delta))

        if metrics["changes"]:
            counts = report.filter("count > 0").withColumn(
                "timestamp", timestamp_literal(run_time)
            )
            entries = per_post.filter(delta != 0).select(
                "id", F.array("hashtag").alias("mentions"), delta.alias("times")
            )
            rewrite_atomically(
                Replacement(self.counts, counts, note=_LEDGER_SYNC_NOTE),
                Replacement(self.ledger, _with_run_columns(entries, run_time), days=()),
            )
        release(latest, per_post)
        return report

    def _adopt_stored_counts(self, run_time: datetime) -> None:
        tweets = self.database.table(TWEETS)
        recover_rewrite(tweets)
        with self._new_ledger(tweets.read(), run_time) as recomputed:
            negated = self.counts.read().select(
                "hashtag", F.negative("count").alias("count")
            )
            if (
                not _sum_by(["hashtag"], recomputed, negated)
                .filter("count != 0")
                .isEmpty()
            ):
                raise ValueError(
                    "The counts are not those of the stored posts; rebuild them first"
                )

    @contextmanager
    def _new_ledger(self, posts: DataFrame, run_time: datetime) -> Iterator[DataFrame]:
        """Yield the tag counts of ``posts``, then rebuild the ledger if the block succeeds."""
        self.counts.write_note("")
        entries = posts.groupBy("id", tags.mentions().alias("mentions")).count()
        with staged(entries.withColumnRenamed("count", "times")) as staged_entries:
            yield _explode_ledger_mentions(staged_entries).groupBy("hashtag").agg(
                F.sum("times").alias("count")
            )
            updatable_entries = drop_nulls(staged_entries, "id").filter(
                "size(mentions) > 0"
            )
            self.ledger.replace(_with_run_columns(updatable_entries, run_time))
        self.counts.write_note(_LEDGER_SYNC_NOTE)


class DailyCounts:
    """Maintains mention counts per day and tag, with a ledger of the post ids already counted."""

    def __init__(self, database: Database):
        self.counts = database.table(DAILY_COUNTS)
        self.ledger = database.table(COUNTED_IDS_LEDGER)

    def rebuild(self, posts: DataFrame, run_time: datetime) -> None:
        """Fully recompute the counts and ledger. Posts with a null date are not counted."""
        self.ledger.replace(_with_run_columns(drop_nulls(posts, "id"), run_time))
        self.counts.replace(count_daily_mentions(drop_nulls(posts, "date")))

    def backfill(self, feed: DataFrame, run_time: datetime) -> list[date]:
        """Count the earliest fetch of each new id, however late, and return the rewritten days."""
        recover_rewrite(self.counts, self.ledger)
        earliest = get_earliest_fetches(feed, ["date", "text", "hashtags"])
        counted_ids = self.ledger.read().select("id").distinct()
        new_posts = materialize(earliest.join(counted_ids, "id", "left_anti"))
        increments, metrics = materialize_with_metrics(
            count_daily_mentions(drop_nulls(new_posts, "date")),
            days=F.collect_set("tweet_day"),
        )
        days = sorted(metrics["days"])
        totals = _sum_by(
            ["tweet_day", "hashtag"], self.counts.read_days(days), increments
        )
        rewrite_atomically(
            Replacement(self.counts, totals, days),
            Replacement(self.ledger, _with_run_columns(new_posts, run_time), days=()),
        )
        return days


def _with_run_columns(entries: DataFrame, run_time: datetime) -> DataFrame:
    run_id = F.lit(f"run-{uuid.uuid4().hex}")
    return entries.withColumns(
        {"run_day": utc_day(timestamp_literal(run_time)), "run_id": run_id}
    )


def _explode_ledger_mentions(entries: DataFrame) -> DataFrame:
    return entries.select("id", F.explode("mentions").alias("hashtag"), "times")


def _sum_by(keys: list[str], left: DataFrame, right: DataFrame) -> DataFrame:
    """Union two DataFrames and sum the non-key columns by ``keys``; missing columns count as 0."""
    unioned = left.unionByName(right, allowMissingColumns=True)
    return unioned.groupBy(*keys).agg(
        *(total(c).alias(c) for c in unioned.columns if c not in keys)
    )


def incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's new posts to the stored table, and return it with those rows flagged."""
    workspace = Workspace(spark)
    tweets = workspace.stored(TWEETS, read_tweets(spark, data_dir))
    append_new_posts(workspace.database, read_feed(spark, data_dir))
    return tweets.read().select(
        *POST_COLUMNS, F.isnotnull("last_change").alias("appended")
    )


def tweet_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored table, and return it with each row's merge action."""
    workspace = Workspace(spark)
    tweets = workspace.stored(TWEETS, read_tweets(spark, data_dir))
    upsert_posts(workspace.database, read_feed(spark, data_dir))
    action = F.coalesce("last_change", F.lit("kept"))
    return tweets.read().select(*POST_COLUMNS, action.alias("action"))


def incremental_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored counts from the feed, and report mentions added and removed per tag."""
    counts = RunningCounts(Workspace(spark).database)
    counts.rebuild(read_tweets(spark, data_dir), RUN_TIME)
    return counts.apply(read_feed(spark, data_dir), RUN_TIME)


def daily_counts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily counts with new and late posts, rewriting only the affected partitions."""
    daily = DailyCounts(Workspace(spark).database)
    daily.rebuild(read_tweets(spark, data_dir), RUN_TIME)
    is_rewritten = F.col("tweet_day").isin(
        daily.backfill(read_feed(spark, data_dir), RUN_TIME)
    )
    return daily.counts.read().select(
        "tweet_day", "hashtag", "count", is_rewritten.alias("day_rewritten")
    )
