"""Test the code paths and query plans for large or skewed data by forcing them on small inputs."""

import random
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import combinations
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tagtide.jobs import load_equivalent_sql
from tagtide.operators import watchlist
from tagtide.operators.balance import attach
from tagtide.operators.coordination import find_coordinated_pairs
from tagtide.operators.ranking import with_running_totals
from tagtide.operators.set_similarity import find_similar_sets
from tagtide.plans import authors, lookups, publishing, trends
from tagtide.runtime import files, scratch
from tagtide.runtime.session import session_settings
from tests.builders import at, get_physical_plan, write_dataset
from tests.compare import assert_same_rows, run_sql


def test_top_hashtags_uses_one_pruned_scan_and_one_shuffle(spark, sample_dir):
    plan = get_physical_plan(publishing.top_hashtags(spark, sample_dir))
    assert plan.count("FileScan") == 1 and "struct<text:string,hashtags:string>" in plan
    assert plan.count("Exchange") == 1 and plan.count("regexp_extract_all") == 2
    assert "partial_count" in plan and "TakeOrderedAndProject" in plan


def test_daily_top_tags_scans_once_and_limits_before_shuffle(spark, sample_dir):
    top_df = trends.daily_top_tags(spark, sample_dir)
    top_df.collect()
    assert (
        "10, Partial" in get_physical_plan(top_df)
        and get_physical_plan(top_df).count("FileScan") == 1
    )


def test_attach_uses_skew_join_for_hot_key(spark):
    df = spark.range(60_000).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")), "id"
    )
    df = df.toDF("key", "value")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_join_conf):
        joined_df = attach(df, df.groupBy("key").count(), "key")
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_large_watchlist_join_fallback_matches_sql(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(watchlist, "MAX_INLINE_ENTRIES", 2)
    for job in (trends.topic_share_of_voice, lookups.tracked_tag_lookup):
        assert_same_rows(
            job(spark, odd_dir), run_sql(load_equivalent_sql(job), odd_dir)
        )


def test_running_totals_accumulate_across_range_partitions(spark):
    df = spark.range(3000).selectExpr(
        "id", "least(id % 7, 2) AS part", "id * 37 % 11 AS size"
    )
    window = Window.partitionBy("part")
    sort_cols = [F.desc("size"), "id"]
    expected_df = df.select(
        "id",
        F.sum("size").over(window.orderBy(*sort_cols)).alias("sizes"),
        F.sum("size").over(window).alias("sizes_total"),
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = with_running_totals(df, sort_cols, ["part"], sizes=F.col("size"))
        assert_same_rows(result_df.select(*expected_df.columns), expected_df)


@pytest.mark.parametrize(
    "job", [authors.author_profile_history, authors.author_tag_profiles]
)
def test_author_timeline_matches_sql_across_range_partitions(spark, odd_dir, job):
    many_partitions_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "60",
    }
    with session_settings(spark, many_partitions_conf):
        assert_same_rows(
            job(spark, odd_dir), run_sql(load_equivalent_sql(job), odd_dir)
        )


@pytest.mark.parametrize(
    ("threshold", "crowded"), [(Fraction(7, 10), 2), (Fraction(1, 2), 1000)]
)
def test_similar_sets_match_brute_force(spark, threshold, crowded):
    rng = random.Random(5)
    base_sets = [
        rng.sample(range(size * 2), size) for size in (8, 9, 10, 12, 17, 24, 35, 90)
    ]
    sets = [
        {item for item in base_set if rng.random() < 0.9} | {rng.randrange(400)}
        for base_set in base_sets
        for _ in range(12)
    ]
    sets += rng.choices(sets[:40], k=25)
    expected = {
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= 8 and len(a & b) >= threshold * len(a | b)
    }
    rows = [(owner, item) for owner, items in enumerate(sets) for item in items]
    members_df = spark.createDataFrame(rows, "owner int, item int")
    assert len(expected) > 100
    assert sorted(
        find_similar_sets(members_df, threshold, 8, crowded).collect()
    ) == sorted(expected)


def test_similar_sets_prune_candidates_just_below_threshold(spark):
    """Without pruning, comparing all 800 million pairs would take minutes."""
    items_expr = "explode(array(-1, -2, -3, -4, -5, -6, 2 * greatest(id, 1), 2 * id + 1)) AS item"
    members_df = spark.range(40_000).selectExpr("id AS owner", items_expr)
    assert find_similar_sets(members_df, Fraction(7, 10), 8).collect() == [
        (0, 1, 7, 7 / 9)
    ]


def test_detects_coordinated_authors_within_viral_burst(spark, tmp_path):
    rng = random.Random(4)

    def make_post(author, text, seconds):
        return {
            "user_name": author,
            "text": text,
            "date": at("03-01") + timedelta(seconds=seconds),
        }

    tweets = [
        make_post(f"u{i}", "#aa #bb #viral", rng.randrange(90)) for i in range(600)
    ]
    tweets += [
        make_post(
            f"u{rng.randrange(15)}",
            f"#aa #bb #set{rng.randrange(4)}",
            rng.randrange(0, 2400, 20),
        )
        for _ in range(150)
    ]
    data_dir = write_dataset(tmp_path, tweets=tweets)
    expected = run_sql(load_equivalent_sql(authors.coordinated_authors), data_dir)
    assert 10 < expected.num_rows < 105
    assert_same_rows(authors.coordinated_authors(spark, data_dir), expected)


def test_coordinated_pairs_avoid_join_explosion_on_hot_keys(spark):
    """Each actor's actions are its grid row and column. A self-join on either yields 64M rows."""
    events_df = spark.range(400 * 400 + 1).selectExpr(
        "id AS actor",
        "explode(array(id % 400, 400 + id div 400 % 400)) AS action",
        "timestamp_seconds(id % 50) AS time",
    )
    pairs_df = find_coordinated_pairs(events_df, 60).select(
        "actor_a", "actor_b", "actions"
    )
    assert pairs_df.collect() == [(0, 160_000, 2)]


def test_both_candidate_pair_strategies_match_brute_force(spark):
    rng = random.Random(6)
    events = [
        (actor, rng.randrange(6), rng.randrange(0, 400, 10))
        for actor in range(150)
        for _ in range(rng.choice([2, 2, 3, 60]))
    ]
    shared_actions = defaultdict(set)
    for (a, action, time), (b, other_action, other_time) in combinations(events, 2):
        if a != b and action == other_action and abs(time - other_time) <= 60:
            shared_actions[a, b].add(action)
    df = spark.createDataFrame(events, "actor int, action int, time int")
    actual = find_coordinated_pairs(
        df.withColumn("time", F.timestamp_seconds("time")), 60
    ).collect()
    expected = [
        (*pair, len(actions))
        for pair, actions in shared_actions.items()
        if len(actions) > 1
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected)


def test_staged_tables_use_shared_folder_and_are_deleted_on_exit(spark):
    with scratch.staged(spark.range(1)) as staged_df:
        path = staged_df.inputFiles()[0]
        assert scratch.shared_folder(spark).removeprefix("file:") in path
    assert not files.exists(spark, path)


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
