"""Command-line interface to refresh tables, ingest feeds, and run streams or built-in jobs."""

import argparse
import json
from collections.abc import Sequence
from datetime import UTC, datetime

from tagtide.jobs import discover_jobs
from tagtide.plans.erasure import erase_accounts
from tagtide.plans.incremental import append_new_posts, upsert_posts
from tagtide.plans.refresh import RefreshPipeline
from tagtide.runtime.session import build_session
from tagtide.schemas import POST_COLUMNS
from tagtide.sinks.rewrite import recover_rewrite
from tagtide.sinks.tables import TWEETS, Database
from tagtide.sources.datasets import (
    read_feed,
    read_tracked_tags,
    read_tweets,
    stream_feed,
)
from tagtide.streaming import counts, ingest, posts, windows

# Maps each stream name to its job class, followed by readers for the static tables it requires.
STREAMS_BY_NAME = {
    "counts": (counts.LiveCounts,),
    "top-index": (counts.LiveIndex,),
    "new-tags": (counts.NewTagRegistry, read_tweets),
    "sliding-counts": (windows.SlidingCounts,),
    "spike-alerts": (windows.SpikeAlerts,),
    "waves": (windows.TagSessions,),
    "topic-engagement": (posts.TopicEngagement, read_tracked_tags),
    "retweet-links": (posts.RetweetLinks,),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tagtide", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    database_options = argparse.ArgumentParser(add_help=False)
    database_options.add_argument(
        "--database", required=True, help="catalog database of the tables"
    )
    database_options.add_argument(
        "--location", help="its folder, if not in the session's warehouse"
    )
    input_options = argparse.ArgumentParser(add_help=False)
    input_options.add_argument(
        "--data", required=True, help="folder of the Parquet input tables"
    )
    export_options = argparse.ArgumentParser(add_help=False)
    export_options.add_argument(
        "--export", required=True, help="folder for the index and the reports"
    )
    stream_options = argparse.ArgumentParser(add_help=False)
    stream_options.add_argument(
        "--folder", required=True, help="folder for the checkpoint and results"
    )
    stream_options.add_argument(
        "--every", help='keep running, with a batch e.g. every "1 minute"'
    )

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    refresh_parser = add_command("refresh", _refresh, database_options, export_options)
    refresh_parser.add_argument(
        "--input", required=True, nargs="+", help="CSV files, folders and globs"
    )
    refresh_parser.add_argument(
        "--run-time",
        type=_parse_timestamp,
        help="ISO time, UTC unless it says otherwise",
    )
    refresh_parser.add_argument(
        "--strict", action="store_true", help="fail on any faulty file"
    )
    refresh_parser.add_argument(
        "--resume", action="store_true", help="carry on with a stopped run"
    )
    add_command("append", _append, database_options, input_options)
    add_command("merge", _merge, database_options, input_options)
    add_command("count", _count, database_options, export_options)
    erase_parser = add_command("erase", _erase, database_options, export_options)
    erase_parser.add_argument(
        "--accounts", required=True, help="text file with one account on each line"
    )
    ingest_parser = add_command("ingest", _ingest, database_options, stream_options)
    ingest_parser.add_argument(
        "--input", required=True, help="folder in which CSV exports land"
    )
    add_command("stream", _stream, input_options, stream_options).add_argument(
        "name", choices=STREAMS_BY_NAME
    )
    run_parser = add_command("run", _run, input_options)
    run_parser.add_argument("job", choices=sorted(discover_jobs()), metavar="JOB")
    run_parser.add_argument(
        "--output", help="new folder for the result as Parquet; else show some rows"
    )
    add_command("list", _list_jobs)
    return parser


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _open_database(arguments: argparse.Namespace) -> Database:
    return Database(build_session(), arguments.database, arguments.location)


def _refresh(arguments: argparse.Namespace) -> None:
    """Load CSV exports, count hashtags and publish the top 50."""
    run = RefreshPipeline(_open_database(arguments), arguments.export).from_exports(
        arguments.input if len(arguments.input) > 1 else arguments.input[0],
        arguments.run_time or datetime.now(UTC),
        strict=arguments.strict,
        resume=arguments.resume,
    )
    print(json.dumps(run.totals))


def _append(arguments: argparse.Namespace) -> None:
    """Append new posts from the feed to the tweets table."""
    database = _open_database(arguments)
    append_new_posts(database, read_feed(database.spark, arguments.data))


def _merge(arguments: argparse.Namespace) -> None:
    """Upsert the latest version of each post in the feed into the tweets table."""
    database = _open_database(arguments)
    upsert_posts(database, read_feed(database.spark, arguments.data))


def _count(arguments: argparse.Namespace) -> None:
    """Compute and publish hashtag counts over all batch-loaded and streamed posts."""
    database = _open_database(arguments)
    recover_rewrite(database.table(TWEETS))
    batch_df, streamed_df = (
        database.table(table_spec).read().select(*POST_COLUMNS)
        for table_spec in (TWEETS, ingest.STREAMED_TWEETS)
    )
    run = RefreshPipeline(database, arguments.export).from_posts(
        batch_df.union(streamed_df), datetime.now(UTC)
    )
    print(json.dumps(run.totals))


def _erase(arguments: argparse.Namespace) -> None:
    """Erase accounts and the retweets of their posts from the tweets table, counts and index."""
    pipeline = RefreshPipeline(_open_database(arguments), arguments.export)
    accounts_df = pipeline.spark.read.text(arguments.accounts).toDF("user_name")
    erase_accounts(pipeline.database, accounts_df, pipeline.index, datetime.now(UTC))


def _ingest(arguments: argparse.Namespace) -> None:
    """Incrementally ingest CSV exports that have not been loaded yet."""
    job = ingest.FileIngest(
        _open_database(arguments), arguments.folder, arguments.input
    )
    job.report()
    job.start(job.watch(), arguments.every).awaitTermination()


def _stream(arguments: argparse.Namespace) -> None:
    """Run a streaming job on the feed, resuming from its checkpoint."""
    spark = build_session()
    job_class, *readers = STREAMS_BY_NAME[arguments.name]
    job = job_class(
        spark, arguments.folder, *(read(spark, arguments.data) for read in readers)
    )
    job.start(stream_feed(spark, arguments.data), arguments.every).awaitTermination()
    job.result().show(truncate=60)


def _run(arguments: argparse.Namespace) -> None:
    """Run a built-in job."""
    result_df = discover_jobs()[arguments.job](build_session(), arguments.data)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=60)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the built-in jobs and their descriptions."""
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:28} {job.__doc__}")
