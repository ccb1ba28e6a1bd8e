"""Tests for incremental loads: preserving unaffected data, idempotency and failure recovery."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tagtide.operators.mentions import count_mentions
from tagtide.plans import incremental
from tagtide.plans.refresh import RefreshPipeline
from tagtide.runtime.session import session_settings
from tagtide.sinks.tables import COUNTS, TWEETS, stored_file
from tests.builders import at, make_df, interrupt_rewrite
from tests.compare import assert_same_rows

NOW = at("04-12")
MERGED_ROWS = [
    ("1", "#ab #new"),
    ("2", "#ab"),
    ("3", "#cd"),
    ("4", "#cd"),
    ("5", "#ab"),
    ("9", "#edit"),
]


@pytest.fixture
def posts(spark):
    rows = [
        {"id": "1", "date": at("03-01"), "text": "#ab #gone"},
        {"id": "1", "date": None, "text": "#gone"},
        {"id": "2", "date": at("03-02"), "text": "#ab"},
        {"id": "3", "date": at("03-03"), "text": "#cd"},
        {"id": "4", "date": at("03-04"), "text": "#cd"},
        {"id": "5", "date": at("03-04"), "text": "#ab"},
    ]
    return make_df(spark, "tweets", rows)


@pytest.fixture
def feed(spark):
    rows = [
        {"id": "1", "date": at("03-02"), "text": "#ab #new"},
        {"id": "9", "date": at("03-03"), "text": "#cd"},
        {"id": "9", "date": at("03-03"), "text": "#edit"},
        {"id": None, "date": at("03-04"), "text": "#lost"},
    ]
    deliveries = [
        {**row, "delivery_id": i, "fetched_at": NOW} for i, row in enumerate(rows)
    ]
    return make_df(spark, "tweet_feed", deliveries * 2)


def texts(table):
    return sorted((row.id, row.text) for row in table.read().collect())


def list_partition_files(table, day=""):
    return {path for path in table.read().inputFiles() if day in path}


def test_append_preserves_existing_files_and_is_idempotent(workspace, posts, feed):
    tweets = workspace.stored(TWEETS, posts)
    rows_before = texts(tweets)
    files_before = list_partition_files(tweets)
    for _ in range(2):
        incremental.append_new_posts(workspace.database, feed)
        assert texts(tweets) == [*rows_before, ("9", "#cd")]
        assert texts(workspace.database.table(incremental.DELIVERIES_WITHOUT_ID)) == [
            (None, "#lost")
        ]
    (new_file,) = list_partition_files(tweets) - files_before
    assert "2021-03-03" in new_file and files_before < list_partition_files(tweets)


def test_upsert_rewrites_only_affected_partitions(workspace, posts, feed):
    tweets = workspace.stored(TWEETS, posts)
    unaffected_files = list_partition_files(tweets, "2021-03-04")
    for _ in range(2):
        incremental.upsert_posts(workspace.database, feed)
        assert texts(tweets) == MERGED_ROWS
    assert list_partition_files(tweets, "2021-03-04") == unaffected_files


def test_interrupted_upsert_recovers_without_data_loss(
    workspace, posts, feed, monkeypatch
):
    tweets = workspace.stored(TWEETS, posts)

    def upsert():
        incremental.upsert_posts(workspace.database, feed)

    interrupt_rewrite(monkeypatch, TWEETS.name, upsert)
    assert ("2", "#ab") not in texts(tweets)
    upsert()
    assert texts(tweets) == MERGED_ROWS


def test_upsert_recovery_moves_staged_files_into_table(
    workspace, posts, feed, monkeypatch
):
    tweets = workspace.stored(TWEETS, posts)
    database = workspace.database
    interrupt_rewrite(
        monkeypatch, TWEETS.name, lambda: incremental.upsert_posts(database, feed)
    )
    staged_files = {
        path.name
        for path in Path(workspace.folder).glob("tables/*.staged-*/**/*.parquet")
    }
    incremental.append_new_posts(database, feed.limit(0))
    assert staged_files and staged_files <= {
        path.rpartition("/")[2] for path in list_partition_files(tweets)
    }


def test_hot_and_null_join_keys_do_not_skew_partitions(spark, workspace, posts):
    skewed_df = spark.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS id",
        "timestamp_seconds(id div 200 * 86400) AS date",
    )
    tweets = workspace.stored(
        TWEETS, posts.unionByName(skewed_df, allowMissingColumns=True)
    )
    outdated_df = tweets.read().filter("id = '1'").select("id", stored_file())
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        retained_df = incremental.drop_outdated_rows(tweets.read(), outdated_df)
        partition_sizes = [
            row["count"]
            for row in retained_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert (
        len(partition_sizes) == 8
        and max(partition_sizes) < 1.6 * sum(partition_sizes) / 8
    )


def test_full_reload_supersedes_interrupted_upsert(workspace, posts, feed, monkeypatch):
    tweets = workspace.stored(TWEETS, posts)
    database = workspace.database
    interrupt_rewrite(
        monkeypatch, TWEETS.name, lambda: incremental.upsert_posts(database, feed)
    )
    tweets.replace(posts.filter("id = '4'"))
    incremental.append_new_posts(database, feed.limit(0))
    assert texts(tweets) == [("4", "#cd")]


def test_running_counts_apply_feed_exactly_once(workspace, posts, feed, monkeypatch):
    running_counts = incremental.RunningCounts(workspace.database)
    running_counts.rebuild(posts, NOW)

    def read_counts():
        return dict(running_counts.counts.read().select("hashtag", "count").collect())

    interrupt_rewrite(
        monkeypatch, "counted_mentions", lambda: running_counts.apply(feed, NOW)
    )
    for _ in range(2):
        running_counts.apply(feed, NOW)
        assert read_counts() == {"ab": 3, "cd": 2, "new": 1, "edit": 1}
    running_counts.apply(feed.replace("#ab #new", "#cd"), NOW)
    assert read_counts() == {"ab": 2, "cd": 3, "edit": 1}


def test_incremental_counts_after_refresh_match_full_recount(workspace, posts, feed):
    database = workspace.database
    running_counts = incremental.RunningCounts(database)
    tweets = workspace.stored(TWEETS, posts)
    running_counts.rebuild(posts.filter("id = '3'"), NOW)
    RefreshPipeline(database, workspace.export_folder).from_posts(tweets.read(), NOW)
    running_counts.apply(feed, NOW)
    incremental.upsert_posts(database, feed)
    expected_df = count_mentions(tweets.read())
    assert_same_rows(
        running_counts.counts.read().select("hashtag", "count"), expected_df
    )


def test_counts_from_untracked_posts_require_rebuild(spark, workspace, posts, feed):
    workspace.stored(TWEETS, posts)
    stale_df = make_df(
        spark, "earlier_counts", [{"hashtag": "ab", "count": 99, "timestamp": NOW}]
    )
    counts = workspace.stored(COUNTS, stale_df)
    with pytest.raises(ValueError, match="rebuild"):
        incremental.RunningCounts(workspace.database).apply(feed, NOW)
    assert counts.read().first()["count"] == 99


def test_backfill_is_idempotent_and_rewrites_only_affected_partitions(
    workspace, posts, feed, monkeypatch
):
    daily_counts = incremental.DailyCounts(workspace.database)
    daily_counts.rebuild(posts, NOW)
    unaffected_files = list_partition_files(daily_counts.counts) - list_partition_files(
        daily_counts.counts, "2021-03-03"
    )
    interrupt_rewrite(
        monkeypatch, "counted_ids", lambda: daily_counts.backfill(feed, NOW)
    )
    assert daily_counts.backfill(feed, NOW) == []
    (row,) = daily_counts.counts.read_days([date(2021, 3, 3)]).collect()
    assert (row.hashtag, row["count"]) == ("cd", 2)
    assert unaffected_files < list_partition_files(daily_counts.counts)
