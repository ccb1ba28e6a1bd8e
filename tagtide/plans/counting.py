"""Alternative counts that show where the standard rule double-counts, truncates or splits tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions import tags
from tagtide.functions.text import fold_case_unicode
from tagtide.operators.balance import spread
from tagtide.operators.mentions import count_mentions, explode_labelled
from tagtide.sources.datasets import read_tweets

# Wildcard patterns longer than this many bytes are hashed before the shuffle.
_MAX_PLAIN_PATTERN = 64


def count_posts(posts: DataFrame) -> DataFrame:
    """Count distinct posts and mentions per tag. Each row with a null id is a separate post."""
    exploded = explode_labelled(
        posts.select("id", tags.mentions().alias("mentions")),
        {
            "mention": F.col("mentions"),
            "post_without_id": F.when(F.isnull("id"), F.array_distinct("mentions")),
        },
        "id",
    )
    per_id = exploded.groupBy("hashtag", "id").agg(
        F.count_if(F.col("label") == "mention").alias("mentions"),
        F.greatest(F.count_if(F.col("label") == "post_without_id"), F.lit(1)).alias(
            "posts"
        ),
    )
    tag_counts = per_id.groupBy("hashtag").agg(
        F.sum("posts").alias("posts"), F.sum("mentions").alias("mentions")
    )
    return tag_counts.withColumn("inflation", F.col("mentions") / F.col("posts"))


def count_unicode_tags(posts: DataFrame) -> DataFrame:
    """Count standalone tags in post text, in any Unicode script."""
    return (
        posts.filter(F.col("text").contains("#"))
        .select(F.explode(tags.extract_unicode_tag_candidates()).alias("capture"))
        .filter(tags.is_unicode_tag(F.col("capture")))
        .groupBy(fold_case_unicode("capture").alias("hashtag"))
        .count()
        .withColumn("non_ascii", F.octet_length("hashtag") > F.length("hashtag"))
    )


def compare_tag_sources(posts: DataFrame) -> DataFrame:
    """Count each tag's list and text mentions, and the rows with it in both sources or only one."""
    list_tags = F.col("listed")
    text_tags = F.col("written")
    metrics = {
        "list_mentions": list_tags,
        "text_mentions": text_tags,
        "rows_both": F.array_intersect(list_tags, text_tags),
        "rows_list_only": F.array_except(list_tags, text_tags),
        "rows_text_only": F.array_except(text_tags, list_tags),
    }
    tags_by_source = posts.select(
        tags.list_mentions().alias("listed"), tags.text_mentions().alias("written")
    )
    return (
        explode_labelled(tags_by_source, metrics)
        .groupBy("hashtag")
        .agg(*(F.count_if(F.col("label") == name).alias(name) for name in metrics))
    )


def find_spelling_variants(
    counts: DataFrame, min_length: int = 5, min_count_ratio: int = 10
) -> DataFrame:
    """Map each tag to the most frequent tag at edit distance 1.

    The preferred tag must be at least ``min_count_ratio`` times as frequent. Two tags are one edit
    apart if and only if they share a wildcard pattern. Each pattern keeps only its most frequent
    tag, which avoids pairwise comparisons.
    """
    eligible_tags = spread(counts.filter(F.length("hashtag") >= min_length))
    sort_key = F.struct(
        (-F.col("count")).alias("lead"), F.col("hashtag").alias("preferred")
    )
    top_tag_per_pattern = (
        _with_wildcard_patterns(eligible_tags.filter(F.col("count") >= min_count_ratio))
        .groupBy("pattern")
        .agg(F.min(sort_key).alias("leader"))
    )
    return (
        _with_wildcard_patterns(eligible_tags)
        .join(top_tag_per_pattern.hint("merge"), "pattern")
        .filter(-F.col("leader.lead") >= F.col("count") * min_count_ratio)
        .filter(F.col("leader.preferred") != F.col("hashtag"))
        .groupBy("hashtag", "count")
        .agg(F.min("leader").alias("best"))
        .select("hashtag", "count", "best.preferred", -F.col("best.lead"))
        .toDF("hashtag", "count", "preferred", "preferred_count")
    )


def _with_wildcard_patterns(counts: DataFrame) -> DataFrame:
    """Explode each tag into patterns with one ``*`` inserted or substituted at each position."""
    step, pattern = F.col("step"), F.col("pattern")
    digest = F.when(F.octet_length(pattern) > _MAX_PLAIN_PATTERN, F.sha2(pattern, 256))
    return (
        counts.withColumn(
            "step", F.explode(F.sequence(F.lit(0), F.length("hashtag") * 2))
        )
        .withColumn(
            "pattern", F.overlay("hashtag", F.lit("*"), F.floor(step / 2) + 1, step % 2)
        )
        .select(
            "hashtag", "count", F.coalesce(digest, pattern, F.lit("")).alias("pattern")
        )
    )


def tag_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hashtag once per post, and report the ratio of mentions to posts."""
    return count_posts(read_tweets(spark, data_dir))


def unicode_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Unicode hashtags, including those that the standard rule truncates or misses."""
    return count_unicode_tags(read_tweets(spark, data_dir))


def tag_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the agreement between tag lists and post text for each hashtag."""
    return compare_tag_sources(read_tweets(spark, data_dir))


def tag_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each likely misspelled hashtag to its more common spelling."""
    return find_spelling_variants(count_mentions(read_tweets(spark, data_dir)))
