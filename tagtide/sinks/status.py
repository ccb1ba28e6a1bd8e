"""Log the status of each run, along with a chat webhook payload."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.dates import timestamp_literal, utc_day, utc_text
from tagtide.sinks.tables import COUNTS, TWEETS

logger = logging.getLogger(__name__)

TOTALS = (
    "files",
    "unmet",
    "tweet_rows",
    "tags",
    "mentions",
    "exported",
    "accepted",
    "shortfall",
)
STATUS_SCHEMA = (
    "status string, database string, attempt int, failed_step string, error string, "
    f"run_date string, time_utc string, {' bigint, '.join(TOTALS)} bigint, payload string"
)


@dataclass
class Run:
    """State of a run in progress. The job updates ``step`` and ``totals`` as it executes."""

    database: str
    run_time: datetime
    attempt: int = 1
    step: str | None = None
    totals: dict[str, int] = field(default_factory=dict)


def webhook_payload(message: Column, time_utc: Column) -> Column:
    """Build the JSON payload for a chat message, with a text section and a timestamp footer."""

    def to_markdown(text: Column) -> Column:
        return F.struct(F.lit("mrkdwn").alias("type"), text.alias("text"))

    section = F.struct(
        F.lit("section").alias("type"), to_markdown(message).alias("text")
    )
    footer = to_markdown(F.concat(F.lit("*Time (UTC):* "), time_utc))
    context = F.struct(
        F.lit("context").alias("type"), F.array(footer).alias("elements")
    )
    return F.format_string('{"blocks":[%s,%s]}', F.to_json(section), F.to_json(context))


@dataclass(frozen=True)
class StatusLog:
    """A file-based log with one JSON line per finished run. It does not send notifications."""

    spark: SparkSession
    folder: str

    @contextmanager
    def reporting(self, run: Run) -> Iterator[Run]:
        """Record SUCCESS if the block completes, or FAILED with the current step if it raises."""
        try:
            yield run
        except BaseException as error:
            self._store(run, error)
            raise
        self._store(run, None)

    def read(self) -> DataFrame:
        """Read all status records. A total is null if the run ended before computing it."""
        return self.spark.read.schema(STATUS_SCHEMA).json(self.folder)

    def latest(self) -> DataFrame:
        """Return the latest status record by run time, then attempt."""
        return self.read().orderBy(F.desc("time_utc"), F.desc("attempt")).limit(1)

    def _store(self, run: Run, error: BaseException | None) -> None:
        """Append the run's status record.

        Write failures are only logged, so they cannot fail a successful run or mask its error.
        """
        try:
            self._status_row(run, error).write.json(self.folder, mode="append")
        except Exception:
            logger.exception("Could not store the run's status in %s", self.folder)

    def _status_row(self, run: Run, error: BaseException | None) -> DataFrame:
        failed = error is not None
        status = F.lit("FAILED" if failed else "SUCCESS")
        failed_step = F.lit(run.step if failed else None).cast("string")
        run_date = utc_day(timestamp_literal(run.run_time)).cast("string")
        time_utc = utc_text(timestamp_literal(run.run_time))
        message = F.concat_ws(
            "\n",
            F.format_string("*Hashtag refresh of %s: %s*", run_date, status),
            F.concat(F.lit("Stopped at step: "), failed_step),
            F.lit(f"Tables: `{TWEETS.name}`, `{COUNTS.name}`"),
            *(F.lit(f"{name}: {value}") for name, value in run.totals.items()),
        )
        return self.spark.range(1, numPartitions=1).select(
            status.alias("status"),
            F.lit(run.database).alias("database"),
            F.lit(run.attempt).alias("attempt"),
            failed_step.alias("failed_step"),
            F.lit(f"{type(error).__name__}: {error}" if failed else None).alias(
                "error"
            ),
            run_date.alias("run_date"),
            time_utc.alias("time_utc"),
            *(F.lit(run.totals.get(name)).cast("long").alias(name) for name in TOTALS),
            webhook_payload(message, time_utc).alias("payload"),
        )
