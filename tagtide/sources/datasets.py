"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a file or a folder."""

from pyspark.sql import DataFrame, SparkSession

from tagtide import schemas

# Process a backlog in micro-batches of bounded size. Raise maxFileAge because, by default, Spark
# skips new files with a timestamp over a week older than the latest file it has seen.
FILE_STREAM_OPTIONS = {"maxBytesPerTrigger": 256 * 1024**3, "maxFileAge": "36500d"}


def read_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loaded posts, one row per record. All columns are nullable and IDs may repeat."""
    return spark.read.schema(schemas.POST).parquet(f"{data_dir}/tweets.parquet")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the collector's incremental feed.

    A post may be fetched multiple times, and each fetch may be delivered more than once.
    """
    return spark.read.schema(schemas.DELIVERY).parquet(f"{data_dir}/tweet_feed.parquet")


def stream_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the collector's feed as a stream that picks up files as they arrive."""
    # The braces make the path a glob pattern, which lets the stream accept a single file too.
    return (
        spark.readStream.schema(schemas.DELIVERY)
        .options(**FILE_STREAM_OPTIONS)
        .parquet(f"{data_dir}/{{tweet_feed.parquet}}")
    )


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of expected CSV exports, including their content."""
    return spark.read.schema(schemas.EXPORT_FILE).parquet(
        f"{data_dir}/export_files.parquet"
    )


def read_earlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the legacy counts table written by earlier append-mode runs."""
    return spark.read.schema(schemas.TAG_COUNT).parquet(
        f"{data_dir}/earlier_counts.parquet"
    )


def read_account_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bot classification labels. An account may have multiple conflicting labels."""
    return spark.read.schema(schemas.ACCOUNT_LABEL).parquet(
        f"{data_dir}/account_labels.parquet"
    )


def read_tracked_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained watchlist, without deduplicating or normalizing case."""
    return spark.read.schema(schemas.TRACKED_TAG).parquet(
        f"{data_dir}/tracked_tags.parquet"
    )
