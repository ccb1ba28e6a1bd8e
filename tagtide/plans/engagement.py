"""Hashtag engagement metrics based on the retweets and likes of original posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.numbers import null_to_zero
from tagtide.operators.mentions import explode_tags
from tagtide.operators.posts import drop_nulls, exclude_retweets
from tagtide.operators.quantiles import histogram, median
from tagtide.operators.ranking import top_k_per_group
from tagtide.sources.datasets import read_tweets


def get_original_post_tags(posts: DataFrame) -> DataFrame:
    """Return one row per original post id and tag, with its max ``retweets`` and ``favorites``.

    Both sides are deduplicated before the join, so duplicate input rows cause no fan-out.
    """
    original_posts = drop_nulls(exclude_retweets(posts), "id")
    engagement_counts = original_posts.groupBy("id").agg(
        *(F.max(null_to_zero(name)).alias(name) for name in ("retweets", "favorites"))
    )
    return explode_tags(original_posts, "id").distinct().join(engagement_counts, "id")


def aggregate_engagement_by_tag(posts: DataFrame) -> DataFrame:
    """Return each tag's original post count, total retweets and likes, and exact median likes."""
    total_retweets = F.sum("retweets").alias("retweets")
    return (
        histogram(
            get_original_post_tags(posts), ["hashtag"], "favorites", total_retweets
        )
        .groupBy("hashtag")
        .agg(
            F.sum("frequency").alias("posts"),
            total_retweets,
            F.sum(F.col("favorites") * F.col("frequency")).alias("favorites"),
            median("favorites").alias("median_favorites"),
        )
    )


def rank_posts_by_engagement(posts: DataFrame, k: int = 3) -> DataFrame:
    """Return each tag's top ``k`` original posts by retweets plus likes."""
    engagement = (F.col("retweets") + F.col("favorites")).alias("engagement")
    scored = get_original_post_tags(posts).select("hashtag", "id", engagement)
    ranked = top_k_per_group(scored, ["hashtag"], [F.desc("engagement"), "id"], k)
    return ranked.select("hashtag", "id", "position", "engagement")


def tag_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each hashtag by post engagement rather than mention count."""
    return aggregate_engagement_by_tag(read_tweets(spark, data_dir))


def top_posts_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three original posts by engagement for each hashtag."""
    return rank_posts_by_engagement(read_tweets(spark, data_dir))
