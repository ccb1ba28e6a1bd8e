"""Author reports: activity summaries, profile history, and coordinated or similar accounts."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.dates import MICROS_PER_SECOND, utc_day
from tagtide.functions.tags import tag_set
from tagtide.operators.coordination import find_coordinated_pairs
from tagtide.operators.mentions import prevent_filter_pushdown, explode_mentions
from tagtide.operators.posts import drop_nulls, exclude_retweets
from tagtide.operators.quantiles import histogram, median
from tagtide.operators.ranking import tag_order, top_k_per_group
from tagtide.operators.set_similarity import find_similar_sets
from tagtide.operators.timeline import gaps, build_validity_periods
from tagtide.plans.audiences import get_user_tag_pairs
from tagtide.plans.workspace import Workspace
from tagtide.sources.datasets import read_tweets

PROFILE_COLUMNS = ("user_location", "user_description", "user_verified")


def summarise_authors(posts: DataFrame, num_top_tags: int = 3) -> DataFrame:
    """Return each author's rows, mentions, top tags, active days and median gap between posts."""
    authored_posts = drop_nulls(posts, "user_name")
    activity = authored_posts.groupBy("user_name").agg(
        F.count("*").alias("tweet_rows"),
        F.count_distinct(utc_day("date")).cast("int").alias("active_days"),
    )
    tag_counts = (
        explode_mentions(authored_posts, "user_name")
        .groupBy("user_name", "hashtag")
        .count()
    )
    tag_usage = tag_counts.groupBy("user_name").agg(
        F.sum("count").alias("mentions"), F.count("*").alias("tags")
    )
    sorted_tags = F.sort_array(F.collect_list(F.struct("position", "hashtag")))
    author_top_tags = (
        top_k_per_group(tag_counts, ["user_name"], tag_order(), num_top_tags)
        .groupBy("user_name")
        .agg(F.array_join(sorted_tags["hashtag"], ",").alias("top_tags"))
    )
    median_gaps = (
        histogram(
            gaps(drop_nulls(authored_posts, "date"), "user_name", "date"),
            ["user_name"],
            "gap_micros",
        )
        .groupBy("user_name")
        .agg((median("gap_micros") / MICROS_PER_SECOND).alias("median_gap_seconds"))
    )
    columns = [
        "tweet_rows",
        "mentions",
        "tags",
        "top_tags",
        "active_days",
        "median_gap_seconds",
    ]
    return (
        activity.join(tag_usage, "user_name", "left")
        .join(author_top_tags, "user_name", "left")
        .join(median_gaps, "user_name", "left")
        .fillna(0, ["mentions", "tags"])
        .select("user_name", *columns)
    )


def build_profile_history(posts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of author profiles, taking the max profile on timestamp ties."""
    snapshots = (
        drop_nulls(posts, "user_name", "date")
        .groupBy("user_name", "date")
        .agg(F.max(F.struct(*PROFILE_COLUMNS)).alias("profile"))
    )
    versions = build_validity_periods(snapshots, "user_name", "date", "profile")
    return versions.select(
        "user_name", "version", "profile.*", "valid_from", "valid_to"
    )


def write_profile_history(posts: DataFrame, export_folder: str) -> DataFrame:
    """Overwrite the stored profile history and return it."""
    path = f"{export_folder}/author_profile_history"
    versions = build_profile_history(posts)
    versions.sortWithinPartitions("user_name", "version").write.parquet(
        path, mode="overwrite"
    )
    return posts.sparkSession.read.schema(versions.schema).parquet(path)


def coordinated_pairs(
    posts: DataFrame, min_tags: int = 3, window_seconds: int = 60
) -> DataFrame:
    """Find author pairs that posted the same tag set within ``window_seconds``, for 2+ sets."""
    events = (
        drop_nulls(exclude_retweets(posts), "user_name", "date")
        .select("user_name", "date", prevent_filter_pushdown(tag_set()).alias("tags"))
        .filter(F.size("tags") >= min_tags)
        .select("user_name", F.array_join("tags", ","), "date")
        .toDF("actor", "action", "time")
    )
    pairs = find_coordinated_pairs(events, window_seconds)
    return pairs.toDF("author_a", "author_b", "tag_sets", "first_at", "last_at")


def find_similar_authors(
    posts: DataFrame, threshold: Fraction = Fraction(7, 10), min_tags: int = 8
) -> DataFrame:
    """Pair authors with at least ``min_tags`` tags each and Jaccard similarity >= ``threshold``."""
    pairs = find_similar_sets(
        get_user_tag_pairs(posts).toDF("owner", "item"), threshold, min_tags
    )
    return pairs.toDF("author_a", "author_b", "shared_tags", "similarity")


def author_tag_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each author's post volume, posting frequency and top hashtags."""
    return summarise_authors(read_tweets(spark, data_dir))


def author_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a versioned history of the profile fields embedded in each post."""
    return write_profile_history(
        read_tweets(spark, data_dir), Workspace(spark).export_folder
    )


def coordinated_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that repeatedly post the same hashtags within a minute of each other."""
    return coordinated_pairs(read_tweets(spark, data_dir))


def similar_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that use nearly the same hashtags, which can indicate a campaign."""
    return find_similar_authors(read_tweets(spark, data_dir))
