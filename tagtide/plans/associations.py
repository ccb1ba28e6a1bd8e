"""Hashtag co-occurrence analysis: tag pairs, frequent itemsets and context words."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions import tags
from tagtide.functions.numbers import total
from tagtide.functions.text import extract_words
from tagtide.operators.cooccurrence import (
    count_pairs,
    find_frequent_itemsets,
    count_rows_per_tag,
    build_tag_sets,
)
from tagtide.operators.mentions import explode_tags
from tagtide.operators.ranking import NUM_PUBLISHED_TAGS, top_k_per_group, top_tags
from tagtide.runtime.scratch import materialize, materialize_with_metrics
from tagtide.sources.datasets import read_tweets

# Sentinel tag that matches every row. Real tags are never empty, so it cannot collide with one.
_WILDCARD_TAG = ""


def compute_pair_statistics(posts: DataFrame, min_cooccurrences: int = 2) -> DataFrame:
    """Return tag pairs that co-occur in at least ``min_cooccurrences`` rows, with their lift."""
    tag_sets, metrics = materialize_with_metrics(
        build_tag_sets(posts), tagged_rows=total("rows")
    )
    tag_counts = materialize(
        count_rows_per_tag(tag_sets).filter(F.col("rows") >= min_cooccurrences)
    )
    pair_count, rows_a, rows_b = (
        F.col(c).cast("double") for c in ("together", "rows_a", "rows_b")
    )
    lift = pair_count * metrics["tagged_rows"] / (rows_a * rows_b)
    return (
        count_pairs(tag_sets, min_cooccurrences)
        .join(tag_counts.toDF("tag_a", "rows_a"), "tag_a")
        .join(tag_counts.toDF("tag_b", "rows_b"), "tag_b")
        .select("tag_a", "tag_b", "together", "rows_a", "rows_b", lift.alias("lift"))
    )


def rank_similar_tags(pairs: DataFrame, k: int = 5) -> DataFrame:
    """Return each tag's top ``k`` Jaccard matches from :func:`compute_pair_statistics` output."""
    union_size = F.col("rows_a") + F.col("rows_b") - F.col("together")
    symmetric_pairs = pairs.select(
        F.stack(F.lit(2), "tag_a", "tag_b", "tag_b", "tag_a").alias(
            "hashtag", "related"
        ),
        "together",
        (F.col("together") / union_size).alias("similarity"),
    )
    ranked = top_k_per_group(
        symmetric_pairs, ["hashtag"], [F.desc("similarity"), "related"], k
    )
    return ranked.select("hashtag", "related", "position", "together", "similarity")


def common_bundles(
    posts: DataFrame,
    min_rows: int = 5,
    support_denominator: int = 1000,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of 2 to ``max_size`` tags.

    A set must appear in at least ``min_rows`` rows and ``1 / support_denominator`` of tagged rows.
    """
    tag_sets, metrics = materialize_with_metrics(
        build_tag_sets(posts), tagged_rows=total("rows")
    )
    tagged_rows = metrics["tagged_rows"]
    threshold = max(min_rows, -(-tagged_rows // support_denominator))
    has_multiple_tags = F.size("tags") > 1
    return (
        find_frequent_itemsets(tag_sets.filter(has_multiple_tags), threshold, max_size)
        .filter(has_multiple_tags)
        .select(
            F.array_join("tags", ",").alias("tag_set"),
            F.size("tags").alias("set_size"),
            F.col("rows").alias("tweet_rows"),
            (F.col("rows") / tagged_rows).alias("support"),
        )
    )


def find_context_words(
    posts: DataFrame,
    k: int = NUM_PUBLISHED_TAGS,
    words_per_tag: int = 10,
    min_cooccurrences: int = 5,
) -> DataFrame:
    """For the top ``k`` tags by row count, rank words by the share of their rows with the tag."""
    top_k_tags = top_tags(explode_tags(posts).groupBy("hashtag").count(), k).collect()
    tag_names = [row.hashtag for row in top_k_tags]
    matched_tags = F.filter(
        F.array_distinct(tags.mentions()), lambda tag: tag.isin(tag_names)
    )
    counts = (
        posts.select(F.array_append(matched_tags, _WILDCARD_TAG).alias("tags"), "text")
        .select("tags", F.explode(extract_words()).alias("word"))
        .select(F.explode_outer("tags").alias("hashtag"), "word")
        .groupBy("hashtag", "word")
        .agg(F.count("*").alias("together"))
        .filter(F.col("together") >= min_cooccurrences)
    )
    # Each window partition has at most k + 1 rows; the max is the wildcard count, the word's total.
    word_total = F.max("together").over(Window.partitionBy("word"))
    scored = counts.withColumn("affinity", F.col("together") / word_total)
    order = [F.desc("affinity"), F.desc("together"), "word"]
    ranked = top_k_per_group(
        scored.filter(F.col("hashtag") != _WILDCARD_TAG),
        ["hashtag"],
        order,
        words_per_tag,
    )
    return ranked.select("hashtag", "word", "position", "together", "affinity")


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for hashtag pairs."""
    return compute_pair_statistics(read_tweets(spark, data_dir))


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar tags for each hashtag."""
    return rank_similar_tags(tag_pairs(spark, data_dir))


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two to four hashtags that frequently co-occur."""
    return common_bundles(read_tweets(spark, data_dir))


def tag_context_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten words most strongly associated with each top hashtag."""
    return find_context_words(read_tweets(spark, data_dir))
