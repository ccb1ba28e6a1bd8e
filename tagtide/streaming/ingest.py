"""Exactly-once streaming ingestion of CSV exports from a landing folder."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tagtide.functions.numbers import total
from tagtide.plans.loading import write_rejected_files
from tagtide.plans.workspace import Workspace
from tagtide.runtime.scratch import release, staged
from tagtide.schemas import POST
from tagtide.sinks.tables import TWEETS, Database
from tagtide.sources.csv_records import read_records
from tagtide.sources.landing import Landing, stream_files
from tagtide.streaming.job import StreamJob

# Each day is subpartitioned by stream and batch, so a partition is only ever overwritten by a
# replay of the batch that wrote it.
STREAMED_TWEETS = replace(
    TWEETS,
    name="streamed_tweets",
    schema=StructType(
        [
            *POST.fields,
            StructField("file", StringType()),
            StructField("stream_id", StringType()),
            StructField("batch_id", LongType()),
        ]
    ),
    subpartitions=("stream_id", "batch_id"),
)


class FileIngest(StreamJob):
    """Appends exports that arrive under ``landing_folder``, rejecting files with a bad record.

    Use :meth:`watch` as the input stream. After each batch, ``refused_files`` in the job's folder
    lists all files rejected so far. Multiple jobs can write to the same table.
    """

    def __init__(self, database: Database, folder: str, landing_folder: str):
        super().__init__(database.spark, folder)
        self.landing_folder = landing_folder
        self.tweets = database.table(STREAMED_TWEETS)
        self.faulty_files = self.table(
            "faulty", key="file string", values="bad_records bigint"
        )

    def watch(self) -> DataFrame:
        """Return a stream of the files in the landing folder."""
        return stream_files(self.spark, self.landing_folder)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def store(self, batch: DataFrame, batch_id: int) -> None:
        partition_cols = {
            "stream_id": F.lit(self.stream_id()),
            "batch_id": F.lit(batch_id),
        }
        with staged(batch, self.spark) as batch_files, staged(
            read_records(batch_files)
        ) as records:
            error_counts = records.groupBy("file").agg(
                F.count("fault.reason").alias("bad_records")
            )
            invalid_files = self.faulty_files.write(
                error_counts.filter("bad_records > 0"), batch_id
            )
            valid_records = records.join(invalid_files, "file", "left_anti")
            self.tweets.overwrite(
                valid_records.withColumns(partition_cols), whole_table=False
            )
        self.report()

    def report(self) -> None:
        """Report all files rejected so far, including missing and hidden files no batch sees."""
        landing = Landing.open(self.spark, self.landing_folder, hiding="._")
        audit = landing.inventory.join(self.faulty_files.read(), "file", "full")
        named_audit = audit.withColumn("file_name", F.coalesce("file_name", "file"))
        write_rejected_files(
            named_audit.fillna({"bad_records": 0, "status": "ok"}), self.folder
        )
        release(landing.inventory, landing.unmet)

    def result(self) -> DataFrame:
        return (
            self.tweets.read()
            .groupBy("tweet_day")
            .agg(
                F.count("*").alias("tweet_rows"),
                F.count_distinct("id").alias("ids"),
                F.count_distinct("file").alias("files"),
                total("favorites").alias("favorites"),
            )
        )


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing folder into the day-partitioned table, and summarise it by day."""
    workspace = Workspace(spark)
    job = FileIngest(
        workspace.database, workspace.folder, workspace.landing_folder(data_dir)
    )
    return job.catch_up(job.watch()).result()
