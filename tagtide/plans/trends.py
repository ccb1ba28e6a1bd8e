"""Hashtag usage trends across days, weeks and runs.

Window functions run over daily counts, so even the most frequent tag has only one row per day.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions import tags
from tagtide.functions.dates import utc_day, utc_week
from tagtide.operators.mentions import (
    prevent_filter_pushdown,
    count_daily_mentions,
    count_mentions,
    explode_mentions,
)
from tagtide.operators.posts import drop_nulls
from tagtide.operators.ranking import (
    NUM_PUBLISHED_TAGS,
    tag_order,
    top_k_per_group,
    with_row_numbers,
)
from tagtide.operators.timeline import densify_top_tag_counts
from tagtide.operators.watchlist import with_topics
from tagtide.plans.publishing import filter_latest_run
from tagtide.runtime.scratch import materialize
from tagtide.sources.datasets import read_earlier_counts, read_tracked_tags, read_tweets

WEEK_DAYS = 7


def rank_tags_by_day(posts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` tags per day, with their share of that day's mentions."""
    daily_counts = count_daily_mentions(drop_nulls(posts, "date"))
    day_totals = daily_counts.groupBy("tweet_day").agg(
        F.sum("count").alias("day_total")
    )
    share = (F.col("count") / F.col("day_total")).alias("share")
    return (
        top_k_per_group(daily_counts, ["tweet_day"], tag_order(), k)
        .join(day_totals, "tweet_day")
        .select("tweet_day", "hashtag", "position", "count", share)
    )


def detect_spikes(posts: DataFrame, min_count: int = 10, factor: int = 3) -> DataFrame:
    """Find days when a tag's count is at least ``factor`` times its mean over the prior 7 days.

    The first week of data is excluded because it lacks a full lookback window.
    """
    lookback_window = (
        Window.partitionBy("hashtag")
        .orderBy(F.unix_date("tweet_day"))
        .rangeBetween(-WEEK_DAYS, -1)
    )
    first_day = posts.agg(utc_day(F.min("date"))).scalar()
    count = F.col("count")
    prior_week_count = F.col("earlier")
    return (
        count_daily_mentions(drop_nulls(posts, "date"))
        .withColumn("earlier", F.coalesce(F.sum(count).over(lookback_window), F.lit(0)))
        .filter((count >= min_count) & (count * WEEK_DAYS >= prior_week_count * factor))
        .filter(F.datediff("tweet_day", first_day) >= WEEK_DAYS)
        .select(
            "tweet_day",
            "hashtag",
            count,
            (prior_week_count / WEEK_DAYS).alias("baseline"),
        )
        .withColumn("score", (count + 1) / (F.col("baseline") + 1))
    )


def build_daily_series(posts: DataFrame, k: int = NUM_PUBLISHED_TAGS) -> DataFrame:
    """Return daily counts, running totals and 7-day moving averages for the top ``k`` tags."""
    first_day, last_day = posts.agg(
        utc_day(F.min("date")), utc_day(F.max("date"))
    ).first()
    daily_counts = materialize(count_daily_mentions(posts))
    tag_window = Window.partitionBy("hashtag").orderBy("tweet_day")
    return densify_top_tag_counts(daily_counts, first_day, last_day, k).withColumns(
        {
            "running_total": F.sum("count").over(tag_window),
            "mean_7d": F.avg("count").over(tag_window.rowsBetween(1 - WEEK_DAYS, 0)),
        }
    )


def compute_tag_lifecycles(posts: DataFrame) -> DataFrame:
    """Compute each tag's first and last use, active days, peak day and longest daily streak."""
    daily_counts = (
        explode_mentions(drop_nulls(posts, "date"), "date")
        .groupBy("hashtag", utc_day("date").alias("day"))
        .agg(
            F.count("*").alias("count"),
            F.min("date").alias("first"),
            F.max("date").alias("last"),
        )
    )
    tag_window = Window.partitionBy("hashtag").orderBy("day")
    is_consecutive = F.datediff("day", F.lag("day").over(tag_window)).eqNullSafe(1)
    streaks = daily_counts.withColumn(
        "start", F.when(~is_consecutive, F.col("day"))
    ).withColumn("streak", F.datediff("day", F.max("start").over(tag_window)) + 1)
    return streaks.groupBy("hashtag").agg(
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        F.count("*").cast("int").alias("active_days"),
        F.min_by("day", F.struct(-F.col("count"), "day")).alias("peak_day"),
        F.max("count").alias("peak_count"),
        F.max("streak").alias("longest_streak"),
    )


def compute_rank_changes(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Compare each tag's old and new count and rank, and label changes in top 50 membership."""
    snapshots = [
        counts.select(F.lit(side).alias("side"), "hashtag", "count")
        for side, counts in (("old", old_counts), ("new", new_counts))
    ]
    ranked = with_row_numbers(snapshots[0].union(snapshots[1]), tag_order(), ["side"])

    def pivot_column(side: str, column: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(column))).alias(
            f"{side}_{column}"
        )

    was_top, is_top = (
        F.col(f"{side}_position") <= NUM_PUBLISHED_TAGS for side in ("old", "new")
    )
    transition = (
        F.when(was_top & is_top, "stayed").when(is_top, "entered").when(was_top, "left")
    )
    return (
        ranked.groupBy("hashtag")
        .agg(
            *(
                pivot_column(side, c)
                for c in ("count", "position")
                for side in ("old", "new")
            )
        )
        .withColumn("top50", transition.otherwise("outside"))
    )


def compute_share_of_voice(posts: DataFrame, tracked_tags: DataFrame) -> DataFrame:
    """Compute weekly row counts, distinct authors and share of voice for each tracked topic."""
    tagged_posts = drop_nulls(posts, "date").select(
        utc_week("date").alias("week_start"),
        "user_name",
        prevent_filter_pushdown(tags.tag_set()).alias("tags"),
    )
    week_total = F.sum("tweet_rows").over(Window.partitionBy("week_start"))
    return (
        with_topics(tagged_posts, tracked_tags)
        .withColumn("topic", F.explode("topics"))
        .groupBy("week_start", "topic")
        .agg(
            F.count("*").alias("tweet_rows"),
            F.count_distinct("user_name").alias("authors"),
        )
        .withColumn("share", F.col("tweet_rows") / week_total)
    )


def build_filter_cube(posts: DataFrame) -> DataFrame:
    """Build a cube of row, mention and distinct tag counts by week, client and verified flag.

    ``rolled_up`` is the grouping ID: bit values 4, 2 and 1 mark those dimensions as rolled up.
    Mentions are pre-aggregated at the finest grain, so the 8x expansion copies counts, not posts.
    """
    dimensions = ["week_start", "source", "user_verified"]
    base_counts = (
        posts.withColumn("week_start", utc_week("date"))
        .select(
            *dimensions, F.posexplode_outer(tags.mentions()).alias("place", "hashtag")
        )
        .groupBy(*dimensions, "hashtag")
        .agg(
            F.count_if(F.isnull("place") | (F.col("place") == 0)).alias("tweet_rows"),
            F.count("hashtag").alias("mentions"),
        )
    )
    cube = base_counts.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("tweet_rows").alias("tweet_rows"),
        F.sum("mentions").alias("mentions"),
        F.count_distinct("hashtag").alias("tags"),
    )
    return cube.select("rolled_up", *dimensions, "tweet_rows", "mentions", "tags")


def daily_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 hashtags per day."""
    return rank_tags_by_day(read_tweets(spark, data_dir))


def trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a hashtag spiked relative to its prior 7-day baseline."""
    return detect_spikes(read_tweets(spark, data_dir))


def top_tag_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily time series per published hashtag, for use in a line chart."""
    return build_daily_series(read_tweets(spark, data_dir))


def tag_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each hashtag first appeared, peaked and was last used."""
    return compute_tag_lifecycles(read_tweets(spark, data_dir))


def run_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current ranking with that of the previous run."""
    previous_run = filter_latest_run(read_earlier_counts(spark, data_dir))
    old_counts = previous_run.groupBy("hashtag").agg(F.sum("count").alias("count"))
    return compute_rank_changes(
        old_counts, count_mentions(read_tweets(spark, data_dir))
    )


def topic_share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weekly share of voice of each tracked brand."""
    return compute_share_of_voice(
        read_tweets(spark, data_dir), read_tracked_tags(spark, data_dir)
    )


def mentions_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the totals for every combination of the dashboard's filters."""
    return build_filter_cube(read_tweets(spark, data_dir))
