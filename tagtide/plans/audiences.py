"""Hashtag audience metrics: reach, author concentration, retention and overlap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.dates import utc_week
from tagtide.functions.numbers import total
from tagtide.functions.text import fold_case_unicode
from tagtide.operators.balance import attach
from tagtide.operators.cooccurrence import count_pairs
from tagtide.operators.mentions import explode_mentions, explode_tags
from tagtide.operators.posts import drop_nulls
from tagtide.operators.ranking import (
    NUM_PUBLISHED_TAGS,
    tag_order,
    top_k_per_group,
    top_tags,
)
from tagtide.runtime.scratch import materialize
from tagtide.sources.datasets import read_tweets


def get_user_tag_pairs(posts: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``user_name`` and ``hashtag``."""
    return explode_tags(drop_nulls(posts, "user_name"), "user_name").distinct()


def reach(posts: DataFrame) -> DataFrame:
    """Count each tag's distinct authors and verified authors, and sum its authors' followers."""
    authors = (
        drop_nulls(posts, "user_name")
        .groupBy("user_name")
        .agg(
            F.max("user_followers").alias("followers"),
            F.max("user_verified").alias("verified"),
        )
    )
    return (
        attach(get_user_tag_pairs(posts), authors, "user_name")
        .groupBy("hashtag")
        .agg(
            F.count("*").alias("authors"),
            F.count_if("verified").alias("verified_authors"),
            total("followers").alias("reach"),
        )
    )


def rank_tags_by_location(posts: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` tags by distinct authors for each lower-cased, trimmed location."""
    location = F.trim(fold_case_unicode("user_location"))
    with_location = (
        drop_nulls(posts, "user_name")
        .withColumn("location", location)
        .filter("location != ''")
    )
    counts = (
        explode_tags(with_location, "location", "user_name")
        .groupBy("location", "hashtag")
        .agg(F.count_distinct("user_name").alias("authors"))
    )
    ranked = top_k_per_group(counts, ["location"], tag_order("authors"), k)
    return ranked.select("location", "hashtag", "position", "authors")


def concentration(posts: DataFrame) -> DataFrame:
    """Return each tag's most active author and the Herfindahl index of its mentions by author."""
    per_author = (
        explode_mentions(drop_nulls(posts, "user_name"), "user_name")
        .groupBy("hashtag", "user_name")
        .agg(F.count("*").alias("mentions"))
    )
    mentions = F.col("mentions")
    return per_author.groupBy("hashtag").agg(
        F.sum(mentions).alias("count"),
        F.count("*").alias("authors"),
        F.min_by("user_name", F.struct(-mentions, "user_name")).alias("top_author"),
        (F.sum(mentions) - F.max(mentions)).alias("count_without_top"),
        (F.sum(mentions**2) / F.sum(mentions) ** 2).alias("concentration"),
    )


def compute_audience_overlap(
    posts: DataFrame, k: int = NUM_PUBLISHED_TAGS
) -> DataFrame:
    """Compute shared authors and Jaccard overlap for each pair of the top ``k`` tags by authors.

    Each author is reduced to the set of top tags they use (at most ``k``), and identical sets are
    aggregated. A zero-count set of all ``k`` tags ensures pairs with no shared authors appear too.
    """
    user_tags = materialize(get_user_tag_pairs(posts))
    top_k_tags = materialize(top_tags(user_tags.groupBy("hashtag").count(), k))
    sorted_tags = F.sort_array(F.collect_list("hashtag")).alias("tags")
    tag_sets = (
        user_tags.join(F.broadcast(top_k_tags), "hashtag", "left_semi")
        .groupBy("user_name")
        .agg(sorted_tags)
        .groupBy("tags")
        .agg(F.count("*").alias("rows"))
        .union(top_k_tags.agg(sorted_tags, F.lit(0)))
    )
    shared_authors = F.col("together")
    overlap = shared_authors / (
        F.col("authors_a") + F.col("authors_b") - shared_authors
    )
    return (
        count_pairs(materialize(tag_sets), min_rows=0)
        .join(F.broadcast(top_k_tags.toDF("tag_a", "authors_a")), "tag_a")
        .join(F.broadcast(top_k_tags.toDF("tag_b", "authors_b")), "tag_b")
        .select(
            "tag_a",
            "tag_b",
            shared_authors.alias("shared_authors"),
            overlap.alias("overlap"),
        )
    )


def retention(posts: DataFrame, k: int = NUM_PUBLISHED_TAGS) -> DataFrame:
    """Compute weekly retention by first-use cohort for the top ``k`` tags by author count."""
    valid_posts = drop_nulls(posts, "user_name", "date")
    weekly_usage = explode_tags(
        valid_posts, "user_name", utc_week("date").alias("week")
    ).distinct()
    # Window partitions stay small: one row per author, tag and week, regardless of post volume.
    first_week = F.min("week").over(Window.partitionBy("hashtag", "user_name"))
    week_offset = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    cohorts = materialize(
        weekly_usage.withColumn("cohort_week", first_week)
        .groupBy("hashtag", "cohort_week", week_offset)
        .agg(F.count("*").alias("authors"))
    )
    new_author_counts = cohorts.filter("weeks_later = 0")
    top_k_tags = top_tags(
        new_author_counts.groupBy("hashtag").agg(F.sum("authors").alias("count")), k
    )
    cohort_size = F.max("authors").over(Window.partitionBy("hashtag", "cohort_week"))
    return cohorts.join(F.broadcast(top_k_tags), "hashtag", "left_semi").withColumn(
        "retention", F.col("authors") / cohort_size
    )


def tag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each hashtag's audience by author and follower counts."""
    return reach(read_tweets(spark, data_dir))


def location_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three hashtags by author count for each profile location."""
    return rank_tags_by_location(read_tweets(spark, data_dir))


def tag_author_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure author concentration to identify hashtags dominated by a few accounts."""
    return concentration(read_tweets(spark, data_dir))


def top_tag_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the author overlap for each pair of top hashtags."""
    return compute_audience_overlap(read_tweets(spark, data_dir))


def tag_author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention of weekly author cohorts for the top hashtags."""
    return retention(read_tweets(spark, data_dir))
