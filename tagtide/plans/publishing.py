"""Aggregate posts into the counts table and publish the dashboard exports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.dates import timestamp_literal
from tagtide.operators.mentions import count_mentions
from tagtide.operators.ranking import NUM_PUBLISHED_TAGS, top_tags
from tagtide.plans.workspace import RUN_TIME, Workspace
from tagtide.runtime.scratch import materialize
from tagtide.schemas import TAG_COUNT
from tagtide.sinks.counts_csv import read_counts_csv, write_counts_csv
from tagtide.sinks.rewrite import Replacement, recover_rewrite, rewrite_atomically
from tagtide.sinks.search_index import Receipt, SearchIndex
from tagtide.sinks.tables import COUNTS, Table
from tagtide.sources.datasets import read_earlier_counts, read_tweets


def build_timestamped_counts(
    posts: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Count mentions per hashtag and add the run timestamp, which defaults to the current time."""
    run_timestamp = timestamp_literal(run_time) if run_time else F.current_timestamp()
    return count_mentions(posts).withColumn("timestamp", run_timestamp)


def publish(counts: Table, index: SearchIndex, k: int = NUM_PUBLISHED_TAGS) -> Receipt:
    """Replace the index's documents with the ``k`` most mentioned hashtags of the counts table."""
    return index.replace(top_tags(counts.read(), k))


def filter_latest_run(stored_counts: DataFrame) -> DataFrame:
    """Return the rows of a counts table that have the latest timestamp."""
    return stored_counts.filter(
        F.col("timestamp") == stored_counts.agg(F.max("timestamp")).scalar()
    )


def deduplicate_counts_table(counts: Table) -> DataFrame:
    """Deduplicate a counts table that reruns appended to, keeping one row per tag of the latest run.

    Returns those rows with ``stored_rows`` and ``stored_total``: the tag's row count and summed
    count across all runs before deduplication.
    """
    recover_rewrite(counts)
    per_tag = (
        counts.read()
        .groupBy("hashtag")
        .agg(
            F.max(F.struct("timestamp", "count")).alias("newest"),
            F.count("*").alias("stored_rows"),
            F.sum("count").alias("stored_total"),
        )
    )
    columns = [
        "hashtag",
        "newest.count",
        "newest.timestamp",
        "stored_rows",
        "stored_total",
    ]
    deduplicated = filter_latest_run(materialize(per_tag.select(*columns)))
    rewrite_atomically(Replacement(counts, deduplicated))
    return deduplicated


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every hashtag in the tag lists and texts, without storing anything."""
    return build_timestamped_counts(read_tweets(spark, data_dir), RUN_TIME)


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 50 hashtags by mention count, in descending order."""
    return top_tags(count_mentions(read_tweets(spark, data_dir)))


def hashtag_counts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a counts table containing earlier runs with recomputed counts, and return it."""
    counts = Workspace(spark).stored(COUNTS, read_earlier_counts(spark, data_dir))
    counts.replace(build_timestamped_counts(read_tweets(spark, data_dir), RUN_TIME))
    return counts.read().select(*TAG_COUNT.fieldNames())


def publish_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite an index containing the previous run with the current top 50, and return it."""
    index = SearchIndex(spark, f"{Workspace(spark).export_folder}/index")
    previous_run = filter_latest_run(read_earlier_counts(spark, data_dir))
    index.replace(previous_run.groupBy("hashtag").agg(F.max("count").alias("count")))
    index.replace(top_hashtags(spark, data_dir))
    return index.read()


def counts_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all hashtag counts as CSV files with a header, and read them back."""
    folder = Workspace(spark).export_folder
    write_counts_csv(count_mentions(read_tweets(spark, data_dir)), folder)
    return read_counts_csv(spark, folder)


def counts_rerun_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a counts table to its latest run, and report how much reruns had inflated it."""
    return deduplicate_counts_table(
        Workspace(spark).stored(COUNTS, read_earlier_counts(spark, data_dir))
    )
