"""Author segmentation by post volume, hashtag diversity and reach."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.operators.mentions import explode_tags
from tagtide.operators.posts import drop_nulls
from tagtide.runtime.scratch import materialize_with_metrics
from tagtide.sources.datasets import read_tweets

FEATURE_COLUMNS = ("tweet_rows", "tags", "followers", "top_favorites")

_AUTHORS_PER_TASK = 50_000
_CONSTANT_FEATURE_THRESHOLD = 1e-9


def compute_author_features(posts: DataFrame) -> DataFrame:
    """Return each author's row count, distinct tags, max followers and max likes, floored at 0."""
    authored_posts = drop_nulls(posts, "user_name")
    activity = authored_posts.groupBy("user_name").agg(
        F.count("*").alias("tweet_rows"),
        F.greatest(F.max("user_followers"), F.lit(0)).alias("followers"),
        F.greatest(F.max("favorites"), F.lit(0)).alias("top_favorites"),
    )
    distinct_tags = F.count_distinct("hashtag").alias("tags")
    tag_counts = (
        explode_tags(authored_posts, "user_name")
        .groupBy("user_name")
        .agg(distinct_tags)
    )
    return (
        activity.join(tag_counts, "user_name", "left")
        .fillna(0)
        .select("user_name", *FEATURE_COLUMNS)
    )


def segment_authors(posts: DataFrame, k: int = 8, seed: int = 1) -> DataFrame:
    """Assign each author a k-means ``segment`` using standardised, log-transformed features."""
    authors, metrics = materialize_with_metrics(
        compute_author_features(posts),
        authors=F.count("*"),
        **{f"{name}_mean": F.avg(F.log1p(name)) for name in FEATURE_COLUMNS},
        **{f"{name}_spread": F.stddev_pop(F.log1p(name)) for name in FEATURE_COLUMNS},
    )
    scaled_features = [
        (F.log1p(name) - metrics[f"{name}_mean"]) / stddev
        for name in FEATURE_COLUMNS
        if (stddev := metrics[f"{name}_spread"] or 0) > _CONSTANT_FEATURE_THRESHOLD
    ]
    if not scaled_features:
        return authors.withColumn("segment", F.lit(0))

    points = authors.withColumn("features", array_to_vector(F.array(*scaled_features)))
    # K-means initialisation depends on partitioning and row order, so fix both for reproducibility.
    num_partitions = metrics["authors"] // _AUTHORS_PER_TASK + 2
    sorted_points = points.repartition(
        num_partitions, "user_name"
    ).sortWithinPartitions("user_name")
    # MLlib requires an iteration limit. Set it high enough that only the tolerance stops the fit.
    k_means = KMeans(
        k=k, seed=seed, maxIter=2**31 - 1, tol=0.02, predictionCol="segment"
    )
    return k_means.fit(sorted_points).transform(points).drop("features")


def author_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster authors into eight segments by activity, hashtag diversity, audience and likes."""
    return segment_authors(read_tweets(spark, data_dir))
