"""Load CSV exports from a landing folder into the tweets table.

A load parses each file once into a staging table, validates the staged records, and writes the
target table last. There are three policies for handling bad records:

- :func:`load_sound_files` skips the files that contain one;
- :func:`load_all_or_nothing` fails the load;
- :func:`load_valid_records` quarantines only the bad records.
"""

import logging
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.csv_fields import split_fields
from tagtide.functions.numbers import total
from tagtide.plans.workspace import RUN_TIME, Workspace
from tagtide.runtime.scratch import materialize_with_metrics, staged
from tagtide.schemas import POST_COLUMNS
from tagtide.sinks.status import Run, StatusLog
from tagtide.sinks.tables import TWEETS, Table
from tagtide.sources.csv_records import read_records
from tagtide.sources.datasets import read_feed, read_tweets
from tagtide.sources.landing import Landing

logger = logging.getLogger(__name__)

REJECTED_FILES_SCHEMA = (
    "file_id bigint, file_name string, reason string, bad_records bigint"
)


class RejectedInputError(Exception):
    """The expected export files failed validation and cannot be loaded."""


class MissingFileError(RejectedInputError, FileNotFoundError):
    """An expected file is not in the landing folder, or a named input matches no file."""


class EmptyFileError(RejectedInputError, ValueError):
    """An expected file has zero bytes, or a named input matches only zero-byte files."""


class BadRecordError(RejectedInputError, ValueError):
    """A record has extra fields or an invalid value."""


def audit_files(inventory: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``records``, ``short_records`` and ``bad_records`` counts to each inventory file."""
    aggs = {
        "records": F.count("*"),
        "short_records": F.count_if(F.col("fields") < len(POST_COLUMNS)),
        "bad_records": F.count("fault.reason"),
    }
    per_file = records.groupBy("file").agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    return inventory.join(per_file, "file", "left").fillna(0, list(aggs))


def write_rejected_files(audit: DataFrame, export_folder: str) -> None:
    """Write a report of the audited files that cannot be fully loaded, each with its ``reason``."""
    is_unusable = F.col("status") != "ok"
    reason = (
        F.when(is_unusable, F.col("status")).otherwise("bad_records").alias("reason")
    )
    rejected = audit.filter(is_unusable | (F.col("bad_records") > 0))
    report = rejected.select("file_id", "file_name", reason, "bad_records")
    report.write.json(f"{export_folder}/refused_files", mode="overwrite")


def read_rejected_files(spark: SparkSession, export_folder: str) -> DataFrame:
    """Read the report of files rejected by the last load."""
    return spark.read.schema(REJECTED_FILES_SCHEMA).json(
        f"{export_folder}/refused_files"
    )


def require_all_files(landing: Landing) -> None:
    """Raise unless every file is readable and non-empty. Header-only files are accepted."""
    unusable_files = landing.inventory.filter(F.col("status") != "ok")
    if first := unusable_files.orderBy("file_id").first():
        raise _rejection_error(first.file_name, first.status)


def require_all_inputs(landing: Landing, export_folder: str) -> None:
    """Raise unless every named input matches a loadable file. All unmatched inputs are reported."""
    landing.unmet.write.json(f"{export_folder}/unmet_inputs", mode="overwrite")
    if first := landing.unmet.orderBy(F.desc("status"), "input").first():
        raise _rejection_error(first.input, first.status)
    if landing.readable.isEmpty():
        raise MissingFileError("No input was named")


def _rejection_error(name: str, status: str) -> RejectedInputError:
    if status == "missing":
        return MissingFileError(f"{name} is not there")
    if status == "empty":
        return EmptyFileError(f"{name} has zero bytes")
    return RejectedInputError(f"{name} has a hidden name, as an unfinished upload does")


def load_sound_files(landing: Landing, tweets: Table, export_folder: str) -> int:
    """Overwrite the table from the files that have no bad records, and report the rejected files.

    Returns the number of records loaded.
    """
    return _load_files(landing, tweets, export_folder, fail_on_bad_record=False)


def load_all_or_nothing(landing: Landing, tweets: Table, export_folder: str) -> int:
    """Like :func:`load_sound_files`, but a bad record fails the load before the table changes."""
    return _load_files(landing, tweets, export_folder, fail_on_bad_record=True)


def load_valid_records(
    landing: Landing, tweets: Table, export_folder: str
) -> DataFrame:
    """Overwrite the table with the valid records, and quarantine and return the invalid ones.

    A quarantined record includes its file, record number, error details and field values.
    The load fails if the loaded and quarantined counts do not add up to the input count.
    """
    spark = landing.spark
    path = f"{export_folder}/rejected_records"
    with staged(read_records(landing.readable)) as records:
        invalid_records = records.filter(F.isnotnull("fault.reason"))
        rejects = invalid_records.join(landing.inventory, "file").select(
            "file_id",
            "record_no",
            "fields",
            "id",
            "fault.reason",
            "fault.column_name",
            "fault.raw_value",
            split_fields(F.col("fault.record")).alias("field_values"),
        )
        rejects.write.parquet(path, mode="overwrite")
        tweets.replace(records.filter(F.isnull("fault.reason")))
        num_read = records.count()

    quarantine = spark.read.schema(rejects.schema).parquet(path)
    num_loaded = tweets.read().count()
    num_rejected = quarantine.count()
    if num_loaded + num_rejected != num_read:
        raise RuntimeError(
            f"Read {num_read} records, but loaded {num_loaded} and quarantined {num_rejected}"
        )
    logger.info("Loaded %d records and quarantined %d", num_loaded, num_rejected)
    return quarantine


def _load_files(
    landing: Landing, tweets: Table, export_folder: str, fail_on_bad_record: bool
) -> int:
    is_valid = F.col("bad_records") == 0
    with staged(read_records(landing.readable)) as records:
        audit, metrics = materialize_with_metrics(
            audit_files(landing.inventory, records),
            loaded=total(F.when(is_valid, F.col("records"))),
        )
        write_rejected_files(audit, export_folder)
        if fail_on_bad_record and (
            bad_file := audit.filter(~is_valid).orderBy("file_id").first()
        ):
            raise BadRecordError(
                f"{bad_file.file_name} has {bad_file.bad_records} bad record(s)"
            )
        tweets.replace(records.join(audit.filter(is_valid), "file", "left_semi"))
    return metrics["loaded"]


def input_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each expected export before loading, reporting its status, size and record counts."""
    landing = Landing.open(spark, Workspace(spark).landing_folder(data_dir))
    return audit_files(landing.inventory, read_records(landing.readable)).select(
        "file_id",
        "file_name",
        "status",
        "size_bytes",
        "records",
        "short_records",
        "bad_records",
    )


def load_tweets_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid CSV exports into the day-partitioned tweets table and return it."""
    workspace = Workspace(spark)
    tweets = workspace.database.table(TWEETS)
    landing = Landing.open(spark, workspace.landing_folder(data_dir))
    load_sound_files(landing, tweets, workspace.export_folder)
    return tweets.read().select(*POST_COLUMNS, "tweet_day")


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records, and list the quarantined ones with their location and error."""
    workspace = Workspace(spark)
    tweets = workspace.database.table(TWEETS)
    landing = Landing.open(spark, workspace.landing_folder(data_dir))
    return load_valid_records(landing, tweets, workspace.export_folder).drop(
        "field_values"
    )


def strict_load_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt an all-or-nothing load three times, excluding rejected files before each retry."""
    workspace = Workspace(spark)
    tweets = workspace.stored(TWEETS, read_tweets(spark, data_dir))
    status_log = StatusLog(spark, f"{workspace.export_folder}/status")

    def attempt_load(attempt_no: int, landing: Landing) -> None:
        run = Run(
            workspace.database.name, RUN_TIME, attempt=attempt_no, step="validate"
        )
        with suppress(RejectedInputError), status_log.reporting(run):
            try:
                require_all_files(landing)
                run.step = "load"
                load_all_or_nothing(landing, tweets, workspace.export_folder)
            finally:
                run.totals.update(
                    files=landing.inventory.count(), tweet_rows=tweets.read().count()
                )

    expected_files = Landing.open(spark, workspace.landing_folder(data_dir))
    attempt_load(1, expected_files)
    readable_files = expected_files.without(
        expected_files.inventory.filter("status != 'ok'")
    )
    attempt_load(2, readable_files)
    valid_files = readable_files.without(
        read_rejected_files(spark, workspace.export_folder)
    )
    attempt_load(3, valid_files)
    return status_log.read().select(
        "attempt",
        "status",
        "failed_step",
        "files",
        F.col("tweet_rows").alias("table_rows"),
    )


def table_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a populated tweets table from the feed, and summarise the result by day."""
    workspace = Workspace(spark)
    workspace.stored(TWEETS, read_tweets(spark, data_dir))
    reloaded = workspace.stored(TWEETS, read_feed(spark, data_dir)).read()
    return reloaded.groupBy("tweet_day").agg(
        F.count("*").alias("tweet_rows"),
        F.count_distinct("id").alias("ids"),
        F.count_distinct("user_name").alias("authors"),
    )
