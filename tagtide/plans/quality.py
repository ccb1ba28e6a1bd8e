"""Data quality checks for header mismatches, missing fields, duplicates and late-arriving posts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampType

from tagtide.functions import tags
from tagtide.functions.csv_fields import extract_first_record, split_fields
from tagtide.functions.dates import DAY, HOUR, seconds_between, utc_day
from tagtide.operators.balance import attach
from tagtide.operators.posts import get_earliest_fetches, drop_nulls
from tagtide.operators.quantiles import histogram, percentile
from tagtide.runtime.scratch import materialize
from tagtide.schemas import POST, POST_COLUMNS
from tagtide.sources.datasets import read_export_files, read_feed, read_tweets


def compare_headers(export_files: DataFrame) -> DataFrame:
    """Return one row for each position where a file's header differs from the post schema."""
    expected_header = F.lit(list(POST_COLUMNS))
    header = split_fields(extract_first_record("content"))
    name_pairs = F.arrays_zip(expected_header.alias("expected"), header.alias("found"))
    expected = F.col("expected")
    found = F.col("found")
    mismatch_type = (
        F.when(found.isNull(), "missing")
        .when(expected.isNull(), "extra")
        .when(found.isin(*POST_COLUMNS), "moved")
        .otherwise("unknown")
    )
    return (
        export_files.filter(F.octet_length("content") > 0)
        .select("file_id", F.posexplode(name_pairs).alias("index", "names"))
        .select("file_id", (F.col("index") + 1).alias("position"), "names.*")
        .filter(~expected.eqNullSafe(found))
        .withColumn("problem", mismatch_type)
    )


def find_duplicate_files(export_files: DataFrame) -> DataFrame:
    """Return non-empty files that duplicate an earlier file, each with the original's id.

    Files are compared by digest to avoid shuffling their contents.
    """
    file_digests = materialize(
        export_files.filter(F.octet_length("content") > 0).select(
            "file_id",
            "file_name",
            "received_at",
            F.octet_length("content").cast("long").alias("size_bytes"),
            F.sha2("content", 256).alias("digest"),
        )
    )
    first_file = F.min_by("file_id", F.struct("received_at", "file_id")).alias(
        "first_file_id"
    )
    return (
        attach(file_digests, file_digests.groupBy("digest").agg(first_file), "digest")
        .filter("file_id != first_file_id")
        .drop("digest")
    )


def profile_columns(posts: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts and maximum string length per day and column.

    Cells are pre-aggregated by value so that a high-volume day is spread across all tasks.
    """
    unpivoted = posts.withColumn("tweet_day", utc_day("date")).select(
        "tweet_day",
        F.stack(F.lit(len(POST)), *_profile_cells()).alias(
            "column_no", "word", "number"
        ),
    )
    value_counts = unpivoted.groupBy("tweet_day", "column_no", "word", "number").count()
    is_null = F.isnull("word") & F.isnull("number")
    profile = value_counts.groupBy("tweet_day", "column_no").agg(
        F.sum("count").alias("tweet_rows"),
        F.sum(F.when(is_null, F.col("count")).otherwise(0)).alias("nulls"),
        F.count_if(~is_null).alias("distinct_values"),
        F.max(F.length("word")).alias("max_length"),
    )
    with_names = profile.withColumn(
        "column_no", F.get(F.lit(list(POST_COLUMNS)), "column_no")
    )
    return with_names.withColumnRenamed("column_no", "column_name")


def _profile_cells() -> list[Column]:
    """Build ``stack`` arguments: an (index, string value, numeric value) triple per post column."""

    def encode_value(field: StructField) -> tuple[Column, Column]:
        value = F.col(field.name)
        if field.dataType == StringType():
            return value, F.lit(None).cast("long")
        numeric = (
            F.unix_micros(value)
            if field.dataType == TimestampType()
            else value.cast("long")
        )
        return F.lit(None).cast("string"), numeric

    return [
        expr
        for i, field in enumerate(POST)
        for expr in (F.lit(i), *encode_value(field))
    ]


def find_duplicate_ids(posts: DataFrame) -> DataFrame:
    """Return duplicate ids with their counts of rows, distinct versions and surplus mentions.

    Rows are compared by a 128-bit fingerprint to avoid shuffling text.
    """
    hash_inputs = [
        expr for name in POST_COLUMNS for expr in (F.isnull(name), F.col(name))
    ]
    fingerprint = [F.xxhash64(F.lit(seed), *hash_inputs) for seed in (1, 2)]
    versions = (
        drop_nulls(posts, "id")
        .groupBy("id", *fingerprint, F.size(tags.mentions()).alias("per_row"))
        .agg(F.count("*").alias("copies"))
    )
    total_mentions = F.sum(F.col("copies") * F.col("per_row"))
    per_id = versions.groupBy("id").agg(
        F.sum("copies").alias("tweet_rows"),
        F.count("*").alias("versions"),
        total_mentions.alias("mentions"),
        (total_mentions - F.max("per_row")).alias("surplus_mentions"),
    )
    return per_id.filter("tweet_rows > 1")


def compute_arrival_delays(feed: DataFrame) -> DataFrame:
    """Summarise the delay in seconds between posting and first fetch, by fetch day."""
    delays = drop_nulls(
        get_earliest_fetches(feed, ["fetched_at", "date"]), "date"
    ).select(
        utc_day("fetched_at").alias("fetch_day"),
        seconds_between("date", "fetched_at").alias("delay"),
    )

    def count_posts_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("frequency")).otherwise(0))

    delay = F.col("delay")
    return (
        histogram(delays, ["fetch_day"], "delay")
        .groupBy("fetch_day")
        .agg(
            F.sum("frequency").alias("posts"),
            count_posts_if(delay < 0).alias("early"),
            count_posts_if(delay > HOUR).alias("over_hour"),
            count_posts_if(delay > DAY).alias("over_day"),
            percentile("delay", 95).alias("p95_delay"),
            F.max(delay).alias("max_delay"),
        )
    )


def find_unparsed_tag_lists(posts: DataFrame) -> DataFrame:
    """Return posts whose non-empty tag list yields no mentions, with the likely ``cause``."""
    tag_list = F.col("hashtags")
    cause = (
        F.when(~tag_list.endswith("]"), "cut_off")
        .when(tag_list.contains('"'), "double_quotes")
        .when(F.length(tag_list) < F.octet_length(tag_list), "non_ascii")
        .otherwise("unusable_items")
    )
    unparsed = posts.filter(tags.has_tag_list()).filter(
        F.size(tags.list_mentions()) == 0
    )
    return unparsed.select("id", "source", "hashtags", cause.alias("cause"))


def header_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exports with header mismatches that would misalign columns when loaded by position."""
    return compare_headers(read_export_files(spark, data_dir))


def resent_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate exports whose posts would be double-counted if loaded."""
    return find_duplicate_files(read_export_files(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column by day to help detect loads with missing or shifted fields."""
    return profile_columns(read_tweets(spark, data_dir))


def repeated_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate post ids and the surplus mentions they contribute."""
    return find_duplicate_ids(read_tweets(spark, data_dir))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival delays to determine how long a day partition must accept late data."""
    return compute_arrival_delays(read_feed(spark, data_dir))


def unread_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List posts whose tag list cannot be parsed and goes uncounted, with the likely cause."""
    return find_unparsed_tag_lists(read_tweets(spark, data_dir))
