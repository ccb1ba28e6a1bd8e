"""End-to-end pipeline: validate and load CSV exports, count hashtags, publish, and report."""

import json
from collections.abc import Callable
from contextlib import suppress
from datetime import UTC, datetime, timedelta
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.numbers import total
from tagtide.plans import loading
from tagtide.plans.publishing import publish, build_timestamped_counts
from tagtide.plans.workspace import RUN_TIME, Workspace
from tagtide.runtime import files
from tagtide.sinks.delivery import SUCCESS_STATUS_CODES, IndexClient, deliver
from tagtide.sinks.search_index import SearchIndex
from tagtide.sinks.status import Run, StatusLog
from tagtide.sinks.tables import COUNTS, TWEETS, Database
from tagtide.sources.datasets import read_earlier_counts, read_tweets
from tagtide.sources.landing import Inputs, Landing


class RunStopped(RuntimeError):
    """Raised when the caller stops a run between steps."""


class RefreshPipeline:
    """Rebuilds the tweets table, the counts table and the exported index.

    Each step overwrites its output, so it can be rerun without duplicating rows. The export
    folder receives ``index/``, ``refused_files/``, ``unmet_inputs/``, ``status/`` and
    ``progress.json``. With a ``client``, a final step delivers the export to a live index. Rejected
    documents are counted in the run's ``shortfall``; an unreachable index fails the run.
    """

    def __init__(
        self, database: Database, export_folder: str, client: IndexClient | None = None
    ):
        self.spark = database.spark
        self.database = database
        self.export_folder = export_folder
        self.client = client
        self.index = SearchIndex(self.spark, f"{export_folder}/index")
        self.statuses = StatusLog(self.spark, f"{export_folder}/status")

    def from_exports(
        self,
        inputs: Inputs,
        run_time: datetime,
        *,
        strict: bool = False,
        resume: bool = False,
        should_stop: Callable[[str], bool] | None = None,
    ) -> Run:
        """Run the validate, load, count and publish steps, and record the run status.

        ``inputs`` are files, folders and globs, or one folder with a manifest. If any input has no
        loadable file, the run fails before changing any data. Individual files that are missing,
        empty, hidden or contain a malformed record are reported and skipped; with ``strict`` they
        fail the run. ``resume`` skips steps completed by an interrupted run over the same inputs.
        ``should_stop`` is called with the step name before each step; returning True stops the run.
        """
        run = Run(self.database.name, run_time)
        get_landing = cache(lambda: Landing.open(self.spark, inputs))
        steps = {
            "validate": lambda: self._validate(get_landing(), strict, run),
            "load": lambda: self._load(get_landing(), strict),
            "count": lambda: self._count(self.database.table(TWEETS).read(), run_time),
            "publish": self._publish,
        }
        if self.client:
            steps["deliver"] = lambda: self._deliver(run)
        job_key = {
            "inputs": _input_signature(inputs),
            "database": self.database.name,
            "strict": strict,
        }
        with self.statuses.reporting(run):
            completed = self._read_progress(job_key) if resume else {}
            for step, run_step in steps.items():
                run.step = step
                if step not in completed:
                    self._write_progress(job_key, completed)
                    if should_stop and should_stop(step):
                        raise RunStopped(f"Stopped before the {step} step")
                    completed[step] = run_step()
                run.totals.update(completed[step])
            self._write_progress(job_key, {})
        return run

    def from_posts(self, posts: DataFrame, run_time: datetime) -> Run:
        """Run the count and publish steps on already loaded posts, and record the run status."""
        with self.statuses.reporting(
            Run(self.database.name, run_time, step="count")
        ) as run:
            run.totals.update(tweet_rows=posts.count(), **self._count(posts, run_time))
            run.step = "publish"
            run.totals.update(self._publish())
            if self.client:
                run.step = "deliver"
                run.totals.update(self._deliver(run))
        return run

    def _validate(self, landing: Landing, strict: bool, run: Run) -> dict[str, int]:
        run.totals["files"] = landing.readable.count()
        if not landing.has_manifest:
            run.totals["unmet"] = landing.unmet.count()
            loading.require_all_inputs(landing, self.export_folder)
        if strict:
            loading.require_all_files(landing)
        return dict(run.totals)

    def _load(self, landing: Landing, strict: bool) -> dict[str, int]:
        load = loading.load_all_or_nothing if strict else loading.load_sound_files
        return {
            "tweet_rows": load(landing, self.database.table(TWEETS), self.export_folder)
        }

    def _count(self, posts: DataFrame, run_time: datetime) -> dict[str, int]:
        counts = self.database.table(COUNTS)
        counts.replace(build_timestamped_counts(posts, run_time))
        totals = counts.read().agg(
            F.count("*").alias("tags"), total("count").alias("mentions")
        )
        return totals.first().asDict()

    def _publish(self) -> dict[str, int]:
        return {"exported": publish(self.database.table(COUNTS), self.index).accepted}

    def _deliver(self, run: Run) -> dict[str, int]:
        exported = run.totals["exported"]
        run.totals.update(accepted=0, shortfall=exported)
        accepted = (
            deliver(self.index, self.client)
            .filter(F.col("reply").isin(*SUCCESS_STATUS_CODES))
            .count()
        )
        return {"accepted": accepted, "shortfall": exported - accepted}

    def _read_progress(self, job_key: dict) -> dict[str, dict[str, int]]:
        """Return totals by completed step, or an empty dict if this job has no readable progress.

        Files that were validated but not yet loaded may have changed, so they are revalidated.
        """
        with suppress(json.JSONDecodeError):
            state = json.loads(
                files.read_text(self.spark, f"{self.export_folder}/progress.json")
            )
            if state["job"] == job_key and "load" in state["completed"]:
                return state["completed"]
        return {}

    def _write_progress(
        self, job_key: dict, completed: dict[str, dict[str, int]]
    ) -> None:
        state_json = json.dumps({"job": job_key, "completed": completed})
        files.write_text(self.spark, f"{self.export_folder}/progress.json", state_json)


def _input_signature(inputs: Inputs) -> list:
    """Identify a run's inputs by their paths, or by a hash of the paths for a DataFrame."""
    if isinstance(inputs, DataFrame):
        return list(
            inputs.select("input")
            .distinct()
            .agg(F.bit_xor(F.xxhash64("input")))
            .first()
        )
    return [inputs] if isinstance(inputs, str) else list(inputs)


def refresh(
    inputs: Inputs,
    database: Database,
    export_folder: str,
    run_time: datetime | None = None,
    *,
    strict: bool = False,
    resume: bool = False,
    client: IndexClient | None = None,
) -> DataFrame:
    """Run a refresh and return the published documents; see :meth:`RefreshPipeline.from_exports`."""
    pipeline = RefreshPipeline(database, export_folder, client)
    pipeline.from_exports(
        inputs, run_time or datetime.now(UTC), strict=strict, resume=resume
    )
    return pipeline.index.read()


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on the expected CSV exports and return the published top 50 hashtags."""
    workspace = Workspace(spark)
    folder = workspace.landing_folder(data_dir)
    documents = refresh(folder, workspace.database, workspace.export_folder, RUN_TIME)
    return documents.select("hashtag", "count")


def refresh_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: stop a refresh after loading, resume it, and return the final counts."""
    workspace = Workspace(spark)
    counts = workspace.stored(COUNTS, read_earlier_counts(spark, data_dir))
    folder = workspace.landing_folder(data_dir)
    pipeline = RefreshPipeline(workspace.database, workspace.export_folder)
    with suppress(RunStopped):
        first_run_time = RUN_TIME - timedelta(hours=1)
        pipeline.from_exports(
            folder, first_run_time, should_stop=lambda step: step == "count"
        )
    pipeline.from_exports(folder, RUN_TIME, resume=True)

    documents = pipeline.index.read().select("hashtag", "doc_id")
    return (
        counts.read()
        .join(documents, "hashtag", "left")
        .select(
            "hashtag", "count", "timestamp", F.isnotnull("doc_id").alias("published")
        )
    )


def run_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and publish, then return the run's recorded totals and chat message payload."""
    workspace = Workspace(spark)
    pipeline = RefreshPipeline(workspace.database, workspace.export_folder)
    pipeline.from_posts(read_tweets(spark, data_dir), RUN_TIME)
    return pipeline.statuses.read().select(
        "status",
        "run_date",
        "time_utc",
        "tweet_rows",
        "tags",
        "mentions",
        "exported",
        "payload",
    )
