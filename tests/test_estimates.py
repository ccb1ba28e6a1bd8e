"""Check sketch and sampling estimates against exact counts."""

import math
from collections import Counter, defaultdict

import pytest

from tagtide.plans import estimates
from tagtide.runtime.session import session_settings
from tests.builders import load_posts


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_values_by_tag(posts, column):
    values = defaultdict(list)
    for post in posts:
        for tag in post["tags"] if post[column] is not None else ():
            values[tag].append(post[column])
    return values


def assert_heavy_hitters(rows, exact_counts):
    total = exact_counts.total()
    assert {row.hashtag for row in rows} >= {
        tag for tag, n in exact_counts.items() if n >= total / 1000
    }
    for hashtag, estimate, reported_total in rows:
        assert reported_total == total
        assert (
            exact_counts[hashtag]
            >= total / 2000
            >= abs(estimate - exact_counts[hashtag])
        )


def test_distinct_author_estimates_are_within_tolerance(spark, data_dir):
    authors = group_values_by_tag(load_posts(data_dir), "user_name")
    rows = estimates.approx_tag_authors(spark, data_dir).collect()
    assert {row.hashtag: row.tweet_rows for row in rows} == {
        t: len(a) for t, a in authors.items()
    }
    for row in rows:
        assert row.authors == pytest.approx(len(set(authors[row.hashtag])), rel=0.05)


def test_heavy_hitter_estimates_are_within_tolerance(spark, data_dir):
    exact_counts = Counter(
        tag for post in load_posts(data_dir) for tag in post["mentions"]
    )
    assert_heavy_hitters(
        estimates.approx_heavy_tags(spark, data_dir).collect(), exact_counts
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    text_expr = (
        "concat('#once', id, ' #mid', id % 450, ' #low', id % 1600 DIV 2 * (id % 2))"
    )
    posts_df = spark.range(150_000).selectExpr(
        f"{text_expr} AS text", "string(null) AS hashtags"
    )
    exact_counts = Counter(
        tag[1:] for row in posts_df.collect() for tag in row.text.split()
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_heavy_hitters(
            estimates.estimate_heavy_hitters(posts_df).collect(), exact_counts
        )


def test_engagement_quantiles_are_within_rank_tolerance(spark, data_dir):
    likes = group_values_by_tag(
        [post for post in load_posts(data_dir) if not post["is_retweet"]], "favorites"
    )
    rows = estimates.approx_engagement_quantiles(spark, data_dir).collect()
    assert {row.hashtag: row.tweet_rows for row in rows} == {
        t: len(v) for t, v in likes.items()
    }
    for hashtag, row_count, *quantiles in rows:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in likes[hashtag]
            assert (
                sum(x < value for x in likes[hashtag]) / row_count <= probability + 0.01
            )
            assert (
                sum(x <= value for x in likes[hashtag]) / row_count
                >= probability - 0.01
            )


def test_rolling_7_day_distinct_counts_are_within_tolerance(spark, data_dir):
    posts = [
        {**post, "day": post["date"].date()}
        for post in load_posts(data_dir)
        if post["date"]
    ]
    rows = estimates.approx_rolling_distincts(spark, data_dir).collect()
    assert sorted(row.tweet_day for row in rows) == sorted(
        {post["day"] for post in posts}
    )
    for row in rows:
        window_posts = [
            post for post in posts if 0 <= (row.tweet_day - post["day"]).days < 7
        ]
        authors = {post["user_name"] for post in window_posts} - {None}
        assert row.rows_7d == len(window_posts)
        assert row.authors_7d == pytest.approx(len(authors), rel=0.05)
        assert row.tags_7d == pytest.approx(
            len(group_values_by_tag(window_posts, "day")), rel=0.05
        )


def test_scaled_sample_counts_approximate_exact_counts(spark, data_dir):
    exact_counts = {
        tag: len(set(ids))
        for tag, ids in group_values_by_tag(load_posts(data_dir), "id").items()
    }
    rows = {
        row.hashtag: row
        for row in estimates.sampled_tag_counts(spark, data_dir).collect()
    }
    assert all(
        row.estimate == 10 * row.sampled_posts <= 10 * exact_counts[t]
        for t, row in rows.items()
    )
    for tag, post_count in exact_counts.items():
        assert post_count < 300 or abs(
            rows[tag].estimate - post_count
        ) <= 15 * math.sqrt(post_count)


def test_samples_ten_percent_regardless_of_row_order_and_duplicates(spark):
    posts_df = spark.range(20_000).selectExpr(
        "string(id) AS id", "'#ab' AS text", "'' AS hashtags"
    )
    (row,) = estimates.estimate_counts_from_sample(posts_df).collect()
    assert row.estimate == pytest.approx(20_000, rel=0.07)
    assert estimates.estimate_counts_from_sample(
        posts_df.union(posts_df).repartition(5)
    ).collect() == [row]
