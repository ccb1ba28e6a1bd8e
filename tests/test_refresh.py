"""End-to-end tests for the refresh pipeline: reruns, stop and resume, and status reporting."""

import json

import pytest

from tagtide import cli
from tagtide.plans.loading import EmptyFileError, MissingFileError
from tagtide.plans.refresh import RefreshPipeline, RunStopped, run_status_report
from tagtide.sinks.delivery import FolderIndex
from tagtide.sinks.status import Run, StatusLog
from tagtide.sinks.tables import COUNTS, TWEETS
from tests.builders import at, export, load_posts


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    post = {"date": at("03-01"), "text": "#Ab\n#cd", "hashtags": "['Ab']"}
    (folder / "posts.csv").write_text(export(post, post))
    return folder


@pytest.fixture
def job(workspace):
    return RefreshPipeline(workspace.database, workspace.export_folder)


def published(job):
    return dict(job.index.read().select("hashtag", "count").collect())


def test_rerun_is_idempotent_except_for_run_date(job, inbox):
    first_run = job.from_exports(str(inbox), at("04-01"))
    second_run = job.from_exports(str(inbox), at("04-02"), resume=True)
    assert first_run.totals == second_run.totals
    expected_counts = {"tweet_rows": 2, "tags": 2, "mentions": 6, "exported": 2}
    assert second_run.totals == {"files": 1, "unmet": 0, **expected_counts}
    assert published(job) == {"ab": 4, "cd": 2}
    assert [
        str(row.run_day) for row in job.database.table(COUNTS).read().collect()
    ] == ["2021-04-02"] * 2


def test_stopped_run_resumes_without_reloading(job, inbox):
    with pytest.raises(RunStopped):
        job.from_exports(
            str(inbox), at("04-01"), should_stop=lambda step: step == "count"
        )
    loaded_files = job.database.table(TWEETS).read().inputFiles()
    job.from_exports(str(inbox), at("04-02"), resume=True)

    assert job.database.table(TWEETS).read().inputFiles() == loaded_files
    assert published(job) == {"ab": 4, "cd": 2}
    failed, succeeded = job.statuses.read().orderBy("run_date").collect()
    assert (failed.status, failed.failed_step) == ("FAILED", "count")
    assert "FAILED" in failed.payload
    assert (succeeded.status, succeeded.failed_step, succeeded.tweet_rows) == (
        "SUCCESS",
        None,
        2,
    )


def test_strict_run_fails_validation_on_empty_file(job, inbox):
    (inbox / "nothing.csv").touch()
    with pytest.raises(EmptyFileError):
        job.from_exports(str(inbox), at("04-01"), strict=True)
    assert job.statuses.read().first().failed_step == "validate"


@pytest.mark.parametrize("strict", [False, True])
def test_missing_or_empty_input_fails_without_modifying_tables(
    spark, job, inbox, tmp_path, strict
):
    def list_data_files():
        tables = (job.database.table(layout) for layout in (TWEETS, COUNTS))
        return [sorted(table.read().inputFiles()) for table in (*tables, job.index)]

    job.from_exports([f"{inbox}/*.csv"], at("04-01"))
    files_before = list_data_files()
    (tmp_path / "bare").mkdir()
    (tmp_path / "zero.csv").touch()
    cases = [
        (f"{tmp_path}/bare", MissingFileError),
        ([], MissingFileError),
        ([str(inbox), f"{tmp_path}/zero.csv"], EmptyFileError),
        (
            [str(inbox), f"{tmp_path}/zero.csv", f"{tmp_path}/expected.csv"],
            MissingFileError,
        ),
    ]
    for inputs, expected_error in cases:
        with pytest.raises(expected_error):
            job.from_exports(inputs, at("04-02"), strict=strict)
    assert list_data_files() == files_before and published(job) == {"ab": 4, "cd": 2}
    assert job.statuses.read().filter("failed_step = 'validate'").count() == len(cases)
    assert dict(spark.read.json(f"{job.export_folder}/unmet_inputs").collect()) == {
        f"file:{tmp_path}/zero.csv": "empty",
        f"file:{tmp_path}/expected.csv": "missing",
    }


def test_failed_delivery_resumes_and_status_reports_shortfall(
    workspace, inbox, tmp_path
):
    def make_pipeline(response_fn):
        client = FolderIndex(f"file:{tmp_path}/live", response_fn)
        return RefreshPipeline(workspace.database, workspace.export_folder, client)

    with pytest.raises(ConnectionError):
        make_pipeline(None).from_exports(str(inbox), at("04-01"))
    (inbox / "posts.csv").write_text("")
    pipeline = make_pipeline(lambda tag: 201 if tag == "ab" else 400)
    pipeline.from_exports(str(inbox), at("04-02"), resume=True)
    status_df = pipeline.statuses.read().select(
        "status", "failed_step", "accepted", "shortfall"
    )
    assert sorted(status_df.collect()) == [
        ("FAILED", "deliver", 0, 2),
        ("SUCCESS", None, 1, 1),
    ]
    assert pipeline.client.read(workspace.spark).select(
        "doc_id", "count"
    ).collect() == [("ab", 4)]


def test_status_report_includes_totals_and_chat_payload(spark, odd_dir):
    posts = load_posts(odd_dir)
    mentions = [tag for post in posts for tag in post["mentions"]]
    (row,) = run_status_report(spark, odd_dir).collect()
    assert row[:3] == ("SUCCESS", "2021-04-12", "2021-04-12 06:00:00")
    assert row[3:7] == (len(posts), len(set(mentions)), len(mentions), 50)

    section, context = json.loads(row.payload)["blocks"]
    assert (section["type"], section["text"]["type"]) == ("section", "mrkdwn")
    for substring in ("SUCCESS", TWEETS.name, COUNTS.name, "2021-04-12"):
        assert substring in section["text"]["text"]
    footer = {"type": "mrkdwn", "text": "*Time (UTC):* 2021-04-12 06:00:00"}
    assert context == {"type": "context", "elements": [footer]}


def test_status_write_failure_does_not_affect_run_outcome(spark, tmp_path, caplog):
    (tmp_path / "a_file").touch()
    unwritable_log = StatusLog(spark, str(tmp_path / "a_file" / "status"))
    with unwritable_log.reporting(Run("db", at("04-01"))):
        pass
    assert "Could not store" in caplog.text
    with pytest.raises(KeyError), unwritable_log.reporting(Run("db", at("04-01"))):
        raise KeyError("the real error")


def test_cli_commands(spark, inbox, odd_dir, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    db_args = ["--database", "from_cli", "--location", str(tmp_path / "tables")]
    cli.main(
        ["refresh", *db_args, "--input", str(inbox), "--export", str(tmp_path / "out")]
    )
    assert json.loads(capsys.readouterr().out)["mentions"] == 6
    cli.main(["append", *db_args, "--data", odd_dir])
    assert spark.table("from_cli.tweets").count() > 2
    cli.main(
        ["run", "dashboard_bar", "--data", odd_dir, "--output", str(tmp_path / "bars")]
    )
    assert spark.read.parquet(str(tmp_path / "bars")).count() == 20
    for _ in range(2):
        cli.main(
            [
                "ingest",
                *db_args,
                "--input",
                str(inbox),
                "--folder",
                str(tmp_path / "ingest"),
            ]
        )
    assert spark.table("from_cli.streamed_tweets").count() == 2
    cli.main(["count", *db_args, "--export", str(tmp_path / "out")])
    row_count = json.loads(capsys.readouterr().out)["tweet_rows"]
    assert row_count == spark.table("from_cli.tweets").count() + 2
    (tmp_path / "accounts").write_text("ann\n")
    cli.main(
        [
            "erase",
            *db_args,
            f"--export={tmp_path}/out",
            f"--accounts={tmp_path}/accounts",
        ]
    )
    assert spark.table("from_cli.tweets").filter("user_name = 'ann'").isEmpty()
    cli.main(
        ["stream", "new-tags", "--data", odd_dir, "--folder", str(tmp_path / "new")]
    )
    assert "fresh0" in capsys.readouterr().out
    cli.main(["list"])
    assert "full_refresh" in capsys.readouterr().out
