"""Failure simulations that report the state after each refresh with bad input or a faulty index."""

from contextlib import suppress
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.dates import utc_day
from tagtide.functions.numbers import total
from tagtide.plans.loading import RejectedInputError
from tagtide.plans.refresh import RefreshPipeline
from tagtide.plans.workspace import RUN_TIME, Workspace
from tagtide.runtime import files
from tagtide.runtime.scratch import materialize
from tagtide.sinks.delivery import FolderIndex, read_replies
from tagtide.sinks.tables import COUNTS, TWEETS
from tagtide.sources.datasets import read_export_files, read_tweets
from tagtide.sources.landing import write_files


def named_inputs_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run successive refreshes from a folder, two globs, a file list and an empty folder."""
    workspace = Workspace(spark)
    root, empty_folder = (
        files.qualify_path(spark, f"{workspace.folder}/{n}")
        for n in ("landing", "empty")
    )
    files.make_folder(spark, empty_folder)
    month = F.substring(utc_day("received_at").cast("string"), 1, 7)
    export_files = read_export_files(spark, data_dir).select(
        F.format_string("%s/%d/posts.csv", month, "file_id").alias("file"), "content"
    )
    input_path = F.concat(F.lit(f"{root}/"), "file").alias("input")
    file_paths = materialize(write_files(export_files, root).select(input_path))
    globs = [f"{root}/2021-0[13]/*/*.csv", f"{root}/2021-03/*/*.csv"]

    pipeline = RefreshPipeline(workspace.database, workspace.export_folder)
    tweets = workspace.database.table(TWEETS)
    counts = workspace.database.table(COUNTS)
    pipeline.index.replace(counts.read())
    results = []
    for run_number, inputs in enumerate([root, globs, file_paths, empty_folder], 1):
        with suppress(RejectedInputError):
            pipeline.from_exports(inputs, RUN_TIME + timedelta(hours=run_number))
        result = pipeline.statuses.latest().select(
            F.lit(run_number).alias("run"),
            "status",
            "files",
            "unmet",
            tweets.read().agg(F.count("*")).scalar().alias("table_rows"),
            counts.read().agg(total("count")).scalar().alias("mentions"),
            pipeline.index.read().agg(F.count("*")).scalar().alias("documents"),
        )
        results.append(materialize(result))
    return reduce(DataFrame.union, results)


def index_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the top 50 to an index that accepts all, then rejects some, then is unreachable."""
    workspace = Workspace(spark)
    folder = files.qualify_path(spark, f"{workspace.folder}/live_index")
    responders = [
        lambda _: 201,
        lambda tag: 400 if any(map(str.isdigit, tag)) else 200,
        None,
    ]
    results = []
    for run_number, responder in enumerate(responders, 1):
        client = FolderIndex(folder, responder)
        pipeline = RefreshPipeline(workspace.database, workspace.export_folder, client)
        with suppress(ConnectionError):
            pipeline.from_posts(
                read_tweets(spark, data_dir), RUN_TIME + timedelta(hours=run_number)
            )
        status = pipeline.statuses.latest().first()
        indexed_counts = client.read(spark).select(
            "doc_id", F.col("count").alias("stored_count")
        )
        result = (
            pipeline.index.read()
            .join(read_replies(pipeline.index), "doc_id", "left")
            .join(indexed_counts, "doc_id", "left")
            .select(
                F.lit(run_number).alias("run"),
                "doc_id",
                "count",
                "reply",
                "stored_count",
                F.lit(status.accepted).cast("long").alias("accepted"),
                F.lit(status.shortfall).cast("long").alias("shortfall"),
                F.lit(status.status).alias("status"),
            )
        )
        results.append(materialize(result))
    return reduce(DataFrame.union, results)
