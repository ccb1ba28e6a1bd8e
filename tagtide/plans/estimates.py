"""Approximate aggregations using sketches and sampling, for when exact ones are too expensive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions import tags
from tagtide.functions.dates import utc_day
from tagtide.operators.mentions import explode_mentions, explode_tags
from tagtide.operators.posts import drop_nulls, exclude_retweets
from tagtide.plans.workspace import Workspace
from tagtide.sources.datasets import read_tweets

# HyperLogLog sketches have up to 2^14 registers: a standard error of 0.8%, in at most 16 kB.
SKETCH_BITS = 14

# Quantile sketches have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Pre-merge per-task sketches in this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 512


def estimate_tag_authors(posts: DataFrame) -> DataFrame:
    """Return each tag's exact row count and approximate distinct author count."""
    return (
        explode_tags(drop_nulls(posts, "user_name"), "user_name")
        .groupBy("hashtag")
        .agg(
            F.count("*").alias("tweet_rows"),
            F.hll_sketch_estimate(_distinct_sketch(F.col("user_name"))).alias(
                "authors"
            ),
        )
    )


def estimate_heavy_hitters(
    posts: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Find all tags with at least ``1 / support_denominator`` of mentions, none below half that.

    A frequent-items sketch keeps ``10 * support_denominator`` counters, regardless of tag
    cardinality. It never underestimates, and overestimates by less than half the threshold.
    """
    max_items_tracked = F.lit(10 * support_denominator)
    sketches = (
        explode_mentions(posts)
        .groupBy(F.pmod(F.spark_partition_id(), _MERGE_GROUPS))
        .agg(
            F.call_function(
                "approx_top_k_accumulate", "hashtag", max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("mentions"),
        )
    )
    # Group by a constant so empty input yields no rows; otherwise Spark fails to build the sketch.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
        F.sum("mentions").alias("total"),
    )
    top_k_tags = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(2 * support_denominator)
    )
    estimates = merged.select(
        F.inline(top_k_tags).alias("hashtag", "estimate"), "total"
    )
    return estimates.filter(F.col("estimate") * support_denominator >= F.col("total"))


def estimate_like_quantiles(posts: DataFrame) -> DataFrame:
    """Return each tag's row count and approximate p50, p90 and p99 likes, excluding retweets."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "favorites", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        explode_tags(drop_nulls(exclude_retweets(posts), "favorites"), "favorites")
        .groupBy("hashtag")
        .agg(
            F.count("*").alias("tweet_rows"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def summarise_days(posts: DataFrame) -> DataFrame:
    """Return one bounded-size row per day with a row count and mergeable author/tag sketches."""
    exploded = drop_nulls(posts, "date").select(
        utc_day("date").alias("tweet_day"),
        "user_name",
        F.posexplode_outer(F.array_distinct(tags.mentions())).alias("place", "hashtag"),
    )
    is_first_position = F.isnull("place") | (F.col("place") == 0)
    return exploded.groupBy("tweet_day").agg(
        F.count_if(is_first_position).alias("tweet_rows"),
        _distinct_sketch(F.when(is_first_position, F.col("user_name"))).alias(
            "authors"
        ),
        _distinct_sketch(F.col("hashtag")).alias("tags"),
    )


def merge_rolling_week(summaries: DataFrame) -> DataFrame:
    """Merge daily summaries into trailing 7-day row counts and distinct author/tag estimates."""
    day = F.col("tweet_day")
    return (
        summaries.withColumn("week_end", F.explode(F.sequence(day, F.date_add(day, 6))))
        .groupBy("week_end")
        .agg(
            F.max(day).alias("tweet_day"),
            F.sum("tweet_rows").alias("rows_7d"),
            F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("authors_7d"),
            F.hll_sketch_estimate(F.hll_union_agg("tags")).alias("tags_7d"),
        )
        .filter(day == F.col("week_end"))
        .drop("week_end")
    )


def estimate_counts_from_sample(
    posts: DataFrame, sampling_factor: int = 10
) -> DataFrame:
    """Count posts per tag in a ``1 / sampling_factor`` sample of ids, and scale the counts up.

    Sampling by a hash of the id is deterministic and keeps all rows of a post together.
    """
    sample = drop_nulls(posts, "id").filter(
        F.xxhash64("id") < -(2**63) + 2**64 // sampling_factor
    )
    return (
        explode_tags(sample, "id")
        .groupBy("hashtag")
        .agg(F.count_distinct("id").alias("sampled_posts"))
        .withColumn("estimate", F.col("sampled_posts") * sampling_factor)
    )


def _distinct_sketch(text: Column) -> Column:
    """Build an HLL sketch, prefixing values because sketches skip empty strings like nulls."""
    return F.hll_sketch_agg(F.concat(F.lit("."), text), SKETCH_BITS)


def approx_tag_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors per hashtag, using a fixed amount of memory per tag."""
    return estimate_tag_authors(read_tweets(spark, data_dir))


def approx_heavy_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hashtags with at least 0.1% of all mentions, without counting the long tail."""
    return estimate_heavy_hitters(read_tweets(spark, data_dir))


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of likes for each hashtag."""
    return estimate_like_quantiles(read_tweets(spark, data_dir))


def approx_rolling_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily summaries, then estimate rolling 7-day distinct authors and tags from them."""
    path = f"{Workspace(spark).export_folder}/daily_summaries"
    summaries = summarise_days(read_tweets(spark, data_dir))
    summaries.write.parquet(path)
    return merge_rolling_week(spark.read.schema(summaries.schema).parquet(path))


def sampled_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate post counts per hashtag from a deterministic 10% sample."""
    return estimate_counts_from_sample(read_tweets(spark, data_dir))
