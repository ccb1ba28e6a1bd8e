"""Automation (bot) scores for accounts, and hashtag counts discounted by those scores.

The score needs no labelled accounts. It is a weighted mean of five signals between 0 and 1,
all of which are returned so that a score can be explained.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.dates import HOUR, period_number, utc_day
from tagtide.functions.numbers import null_to_zero
from tagtide.functions.tags import mentions
from tagtide.operators.balance import attach
from tagtide.operators.posts import drop_nulls
from tagtide.operators.timeline import gaps
from tagtide.runtime.scratch import materialize
from tagtide.sources.datasets import read_tweets

SIGNAL_WEIGHTS = {
    "pace": 0.2,
    "all_hours": 0.15,
    "regularity": 0.1,
    "private_client": 0.3,
    "tag_repetition": 0.25,
}

# Posts per active day at which the pace signal is 0.5.
HIGH_POSTING_RATE = 5

# Row count at which shrinkage halves the score. Small samples are unreliable: a single post
# always looks repetitive.
SCORE_SHRINKAGE = 10


def extract_posting_features(posts: DataFrame) -> DataFrame:
    """Materialize the columns needed for scoring and discounting in a single scan."""
    return materialize(
        posts.select("user_name", "date", "source", mentions().alias("mentions"))
    )


def score_authors(features: DataFrame) -> DataFrame:
    """Compute each author's row count, signals and ``score`` from :func:`extract_posting_features`.

    - ``pace``: many posts per active day.
    - ``all_hours``: posts spread evenly across all 24 hours, with no overnight break.
    - ``regularity``: intervals between posts that vary less than random ones would.
    - ``private_client``: a client application that hardly anyone else uses.
    - ``tag_repetition``: the same tag on most posts.
    """
    authored_posts = drop_nulls(features, "user_name")
    signals = _compute_client_features(authored_posts)
    for signal_df in (
        _compute_time_features(authored_posts),
        _compute_regularity(authored_posts),
        _count_top_tag_rows(authored_posts),
    ):
        signals = signals.join(signal_df, "user_name", "left")
    row_count = F.col("tweet_rows")
    signals = signals.withColumn(
        "tag_repetition", F.col("favourite_tag_rows") / row_count
    ).fillna(0.0)
    weighted_mean = sum(F.col(name) * weight for name, weight in SIGNAL_WEIGHTS.items())
    score = weighted_mean * row_count / (row_count + SCORE_SHRINKAGE)
    return signals.select("user_name", row_count, *SIGNAL_WEIGHTS, score.alias("score"))


def discount_counts(features: DataFrame, scores: DataFrame) -> DataFrame:
    """Count each tag's mentions, both unweighted and weighted by 1 minus the author's score."""
    tag_mentions = features.select("user_name", F.explode("mentions").alias("hashtag"))
    author_tag_counts = tag_mentions.groupBy("hashtag", "user_name").count()
    return (
        attach(
            author_tag_counts, scores.select("user_name", "score"), "user_name", "left"
        )
        .groupBy("hashtag")
        .agg(
            F.sum("count").alias("count"),
            F.sum(F.col("count") * (1 - null_to_zero("score"))).alias(
                "discounted_count"
            ),
        )
    )


def _compute_client_features(posts: DataFrame) -> DataFrame:
    author_client_counts = posts.groupBy("user_name", "source").count()
    client_totals = author_client_counts.groupBy("source").agg(
        F.sum("count").alias("client_rows")
    )
    author_share = F.col("count") / F.col("client_rows")
    return (
        attach(author_client_counts, client_totals, "source", "left")
        .groupBy("user_name")
        .agg(
            F.sum("count").alias("tweet_rows"),
            (F.sum(author_share * F.col("count")) / F.sum("count")).alias(
                "private_client"
            ),
        )
    )


def _compute_time_features(posts: DataFrame) -> DataFrame:
    dated_posts = drop_nulls(posts, "date")
    posts_per_day = F.count("*") / F.count_distinct(utc_day("date"))
    pace = dated_posts.groupBy("user_name").agg(
        (posts_per_day / (posts_per_day + HIGH_POSTING_RATE)).alias("pace")
    )
    count = F.col("count")
    entropy = F.log(F.sum(count)) - F.sum(count * F.log(count)) / F.sum(count)
    hour_entropy = (
        dated_posts.groupBy("user_name", F.pmod(period_number("date", HOUR), 24))
        .count()
        .groupBy("user_name")
        .agg(F.greatest(entropy / math.log(24), F.lit(0.0)).alias("all_hours"))
    )
    return pace.join(hour_entropy, "user_name")


def _compute_regularity(posts: DataFrame) -> DataFrame:
    coeff_of_variation = F.stddev_samp("gap_micros") / F.avg("gap_micros")
    return (
        gaps(drop_nulls(posts, "date"), "user_name", "date")
        .groupBy("user_name")
        .agg(F.greatest(1 - coeff_of_variation, F.lit(0.0)).alias("regularity"))
    )


def _count_top_tag_rows(posts: DataFrame) -> DataFrame:
    post_tags = posts.select(
        "user_name", F.explode(F.array_distinct("mentions")).alias("hashtag")
    )
    author_tag_counts = post_tags.groupBy("user_name", "hashtag").count()
    return author_tag_counts.groupBy("user_name").agg(
        F.max("count").alias("favourite_tag_rows")
    )


def automated_author_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every account from 0 to 1 by how automated its posting looks."""
    return score_authors(extract_posting_features(read_tweets(spark, data_dir)))


def discounted_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hashtags, down-weighting mentions from automated accounts."""
    features = extract_posting_features(read_tweets(spark, data_dir))
    return discount_counts(features, score_authors(features))
