"""Time-series operators: event gaps, state validity periods, and zero-filled daily counts.

Keys can be heavily skewed, so no window here spans all rows of a key. Windows run within balanced
range buckets of key and time, and then across one summary row per key and bucket.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.dates import micros_between
from tagtide.operators.balance import assign_range_buckets
from tagtide.operators.ranking import top_tags
from tagtide.runtime.scratch import materialize


def gaps(events: DataFrame, key_col: str, time_col: str) -> DataFrame:
    """Return the key and ``gap_micros`` between consecutive distinct timestamps of each key."""
    bucketed = assign_range_buckets(
        events.select(key_col, time_col).distinct(), key_col, time_col
    )
    bucket_window = Window.partitionBy(key_col, "range_no").orderBy(time_col)
    intra_bucket_gaps = bucketed.select(
        key_col, micros_between(F.lag(time_col).over(bucket_window), time_col)
    )

    key_window = Window.partitionBy(key_col).orderBy("range_no")
    boundary_gaps = (
        bucketed.groupBy(key_col, "range_no")
        .agg(F.min(time_col).alias("first"), F.max(time_col).alias("last"))
        .select(key_col, micros_between(F.lag("last").over(key_window), "first"))
    )
    return (
        intra_bucket_gaps.union(boundary_gaps)
        .toDF(key_col, "gap_micros")
        .filter(F.isnotnull("gap_micros"))
    )


def build_validity_periods(
    states: DataFrame, key_col: str, time_col: str, state_col: str
) -> DataFrame:
    """Collapse consecutive equal states into a ``version`` with ``valid_from`` and ``valid_to``.

    ``states`` must have one row per key and timestamp, and no nulls in ``state_col``. The latest
    version of each key has a null ``valid_to``.
    """
    bucket_window = Window.partitionBy(key_col, "range_no").orderBy(time_col)
    full_bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Every candidate after the first in its bucket is guaranteed to start a new version.
    candidates = materialize(
        assign_range_buckets(states, key_col, time_col)
        .withColumn(
            "unchanged",
            F.lag(state_col).over(bucket_window).eqNullSafe(F.col(state_col)),
        )
        .filter(~F.col("unchanged"))
        .select(
            key_col,
            "range_no",
            time_col,
            state_col,
            F.row_number().over(bucket_window).alias("place"),
            F.count("*").over(full_bucket_window).alias("places"),
            F.lead(time_col).over(bucket_window).alias("next_in_range"),
            F.last(state_col).over(full_bucket_window).alias("closing_state"),
        )
    )

    key_window = Window.partitionBy(key_col).orderBy("range_no")
    later_buckets_window = key_window.orderBy(F.desc("range_no")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    matches_previous_state = (
        F.lag("closing_state").over(key_window).eqNullSafe(F.col(state_col))
    )
    starts_version = F.col("opens_version")
    first_valid_from = F.when(starts_version, F.col(time_col)).otherwise(
        F.col("next_in_range")
    )
    bucket_summaries = (
        candidates.filter("place = 1")
        .withColumn("opens_version", ~matches_previous_state)
        .withColumn("starts", F.col("places") - 1 + starts_version.cast("int"))
        .filter("starts > 0")
        .select(
            key_col,
            "range_no",
            starts_version,
            F.sum("starts").over(key_window).alias("closing_version"),
            F.min(first_valid_from)
            .over(later_buckets_window)
            .alias("next_after_range"),
        )
    )
    version = F.col("closing_version") - F.col("places") + F.col("place")
    return (
        candidates.join(bucket_summaries, [key_col, "range_no"])
        .filter(starts_version | (F.col("place") > 1))
        .select(
            key_col,
            version.cast("int").alias("version"),
            state_col,
            F.col(time_col).alias("valid_from"),
            F.coalesce("next_in_range", "next_after_range").alias("valid_to"),
        )
    )


def densify_top_tag_counts(
    daily_counts: DataFrame,
    start_date: date | None,
    end_date: date | None,
    k: int,
    before: date | None = None,
) -> DataFrame:
    """Return zero-filled daily counts of the top ``k`` tags from ``start_date`` to ``end_date``.

    ``daily_counts`` holds counts by ``tweet_day`` and ``hashtag``. If ``before`` is set, only
    earlier days are used to rank the tags.
    """
    ranking_counts = (
        daily_counts.filter(F.col("tweet_day") < before) if before else daily_counts
    )
    top_k_tags = top_tags(
        ranking_counts.groupBy("hashtag").agg(F.sum("count").alias("count")), k
    )
    days = F.sequence(F.lit(start_date).cast("date"), F.lit(end_date).cast("date"))
    counts_in_range = daily_counts.filter(
        F.col("tweet_day").between(start_date, end_date)
    )
    return (
        top_k_tags.select(
            "hashtag", F.explode(days).alias("tweet_day"), F.lit(0).alias("count")
        )
        .unionByName(
            counts_in_range.join(F.broadcast(top_k_tags), "hashtag", "left_semi")
        )
        .groupBy("hashtag", "tweet_day")
        .agg(F.sum("count").alias("count"))
    )
