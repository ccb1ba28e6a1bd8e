"""Tests for on-disk table layout, overwrite behavior and reopening existing tables."""

from datetime import date
from itertools import pairwise

import duckdb
import pyarrow.parquet as pq
import pytest

from tagtide.plans import lookups
from tagtide.plans.publishing import build_timestamped_counts
from tagtide.runtime.session import session_settings
from tagtide.sinks.tables import COUNTS, TWEETS, Database
from tagtide.sources.datasets import read_tweets
from tests.builders import at, make_df, get_physical_plan


def make_dated_posts(spark, *days):
    return make_df(
        spark, "tweets", [{"id": day, "date": day and at(day)} for day in days]
    )


def ids(table):
    return {row.id for row in table.read().collect()}


def test_tweets_are_partitioned_by_day_and_sorted_by_author(spark, odd_dir, tmp_path):
    Database(spark, "laid_out", str(tmp_path)).table(TWEETS).replace(
        read_tweets(spark, odd_dir)
    )
    paths = list(tmp_path.glob("tweets/tweet_day=2021-*/*.parquet"))
    assert len(paths) > 5
    for path in paths:
        rows = pq.ParquetFile(path).read().to_pylist()
        names = [row["user_name"] for row in rows if row["user_name"] is not None]
        assert names == sorted(names)
        assert {f"tweet_day={row['date'].date()}" for row in rows} == {path.parent.name}


def test_file_author_ranges_in_a_partition_overlap_only_at_boundaries(spark, tmp_path):
    authors = spark.range(9000, numPartitions=1).selectExpr(
        "sha2(string(id), 512) AS id",
        "if(id % 3 = 0, '7 hot', md5(string(id))) AS user_name",
    )
    posts = make_dated_posts(spark).unionByName(authors, allowMissingColumns=True)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        Database(spark, "ranged", str(tmp_path)).table(TWEETS).replace(posts)
    files = [
        pq.ParquetFile(path).read() for path in tmp_path.glob("tweets/*/*.parquet")
    ]
    ranges = sorted(
        (file["user_name"][0].as_py(), file["user_name"][-1].as_py()) for file in files
    )
    assert all(previous[1] <= current[0] for previous, current in pairwise(ranges))
    assert (
        sum(lower <= "7 hot" <= upper for lower, upper in ranges) > 1
        and len(ranges) > 3
    )


def test_counts_are_partitioned_by_run_day_and_sorted_by_tag(spark, odd_dir, tmp_path):
    counts = Database(spark, "counted", str(tmp_path)).table(COUNTS)
    counts.replace(build_timestamped_counts(read_tweets(spark, odd_dir), at("04-12")))
    paths = tmp_path.glob("hashtag_counts/run_day=2021-04-12/*.parquet")
    tags_per_file = [
        pq.ParquetFile(path).read()["hashtag"].to_pylist() for path in paths
    ]
    assert tags_per_file and all(tags == sorted(tags) for tags in tags_per_file)


def test_bloom_filter_excludes_missing_author_in_high_cardinality_file(spark, tmp_path):
    authors = spark.range(50_000).selectExpr("sha2(string(id), 256) AS user_name")
    posts = make_dated_posts(spark).unionByName(authors, allowMissingColumns=True)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        Database(spark, "filtered", str(tmp_path)).table(TWEETS).replace(posts)
    probe = f"parquet_bloom_probe('{tmp_path}/tweets/*/*.parquet', 'user_name', 'ann')"
    assert duckdb.sql(f"SELECT bloom_filter_excludes FROM {probe}").fetchall() == [
        (True,)
    ]


def test_lookups_use_partition_pruning_and_predicate_pushdown(spark, workspace):
    tweets = workspace.stored(TWEETS, make_dated_posts(spark, "03-01", "03-09"))
    watchlist = make_df(spark, "tracked_tags", [{"tag": "Ab", "topic": "t"}])
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        range_plan = get_physical_plan(
            lookups.count_tags_in_range(tweets, date(2021, 3, 1), date(2021, 3, 7))
        )
        assert "<= 2021-03-07" in range_plan.split("PartitionFilters:")[1]
        assert "EqualTo(user_name,ann)" in get_physical_plan(
            lookups.get_posts_by_author(tweets, "ann")
        )
        counts = workspace.database.table(COUNTS)
        assert "EqualTo(hashtag,ab)" in get_physical_plan(
            lookups.get_watchlist_counts(counts, watchlist)
        )


def test_overwrite_scope_ignores_session_partition_overwrite_mode(spark, workspace):
    config_key = "spark.sql.sources.partitionOverwriteMode"
    tweets = workspace.stored(TWEETS, make_dated_posts(spark, "03-01", "03-02", None))
    with session_settings(spark, {config_key: "static"}):
        tweets.overwrite(make_dated_posts(spark, "03-03"), whole_table=False)
    with session_settings(spark, {config_key: "dynamic"}):
        tweets.clear([None])
        assert ids(tweets) == {"03-01", "03-02", "03-03"}
        tweets.replace(make_dated_posts(spark, "03-02"))
    assert ids(tweets) == {"03-02"}
    tweets.truncate()
    assert ids(tweets) == set()


def test_table_data_persists_after_catalog_entry_is_dropped(spark, tmp_path):
    database = Database(spark, "reopened", str(tmp_path / "with space"))
    tweets = database.table(TWEETS)
    tweets.replace(make_dated_posts(spark, "03-01", "03-02", None))
    tweets.clear([date(2021, 3, 2), None])
    assert ids(database.table(TWEETS)) == {"03-01"}
    spark.sql("DROP TABLE reopened.tweets")
    assert ids(database.table(TWEETS)) == {"03-01"}


@pytest.mark.parametrize("column", ["hashtag", "count", "timestamp"])
def test_counts_table_rejects_nulls_and_preserves_existing_rows(
    spark, workspace, column
):
    valid_df = make_df(
        spark,
        "earlier_counts",
        [{"hashtag": "ab", "count": 1, "timestamp": at("03-01")}],
    )
    counts = workspace.stored(COUNTS, valid_df)
    with pytest.raises(Exception, match=f"{column} cannot be null"):
        counts.replace(
            valid_df.unionByName(
                valid_df.drop(column), allowMissingColumns=True
            ).repartition(2)
        )
    assert counts.read().count() == 1
