"""Streaming tests for out-of-order batches and failures between batch write and commit."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tagtide.jobs import load_equivalent_sql
from tagtide.plans.loading import read_rejected_files
from tagtide.runtime.session import session_settings
from tagtide.sources.datasets import read_tracked_tags, read_tweets, stream_feed
from tagtide.streaming import counts, ingest, posts, windows
from tagtide.streaming.batch_table import BatchTable
from tests.builders import arrow_table, at, export
from tests.compare import assert_same_rows, run_sql

FEED_JOBS = [
    (counts.stream_hashtag_counts, counts.LiveCounts, []),
    (counts.stream_top_index, counts.LiveIndex, []),
    (counts.stream_new_tags, counts.NewTagRegistry, [read_tweets]),
    (windows.stream_sliding_tag_counts, windows.SlidingCounts, []),
    (windows.stream_spike_alerts, windows.SpikeAlerts, []),
    (windows.stream_tag_waves, windows.TagSessions, []),
    (posts.stream_topic_engagement, posts.TopicEngagement, [read_tracked_tags]),
    (posts.stream_retweet_links, posts.RetweetLinks, []),
]


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class FeedWriter:
    """Writes the feed one file at a time."""

    def __init__(self, spark, folder):
        self.folder = folder / "tweet_feed.parquet"
        self.folder.mkdir()
        self.stream = stream_feed(spark, str(folder))
        self.sent = 0

    def send(self, table):
        temp_path = self.folder / ".unfinished"
        pq.write_table(table, temp_path)
        temp_path.rename(self.folder / f"{self.sent}.parquet")
        self.sent += table.num_rows
        return self.stream

    def say(self, *times_and_texts):
        rows = [
            {
                "delivery_id": i,
                "id": str(i),
                "fetched_at": at(time),
                "date": at(time),
                "text": text,
            }
            for i, (time, text) in enumerate(times_and_texts, self.sent)
        ]
        return self.send(arrow_table("tweet_feed", rows))


@pytest.fixture
def collector(spark, tmp_path):
    return FeedWriter(spark, tmp_path)


def fail_after_batch_write(job, stream):
    original_store = job.store

    def store_and_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise InterruptedError("stopped on purpose")

    job.store = store_and_fail
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job.catch_up(stream)


@pytest.mark.parametrize(("ready_made", "job_class", "readers"), FEED_JOBS)
def test_stream_matches_batch_result_after_failure_and_restart(
    spark, odd_dir, workspace, collector, ready_made, job_class, readers
):
    def create_job():
        return job_class(
            spark, workspace.folder, *(read(spark, odd_dir) for read in readers)
        )

    feed = pq.read_table(f"{odd_dir}/tweet_feed.parquet")
    create_job().catch_up(collector.send(feed[:110]))
    fail_after_batch_write(create_job(), collector.send(feed[110:220]))
    job = create_job().catch_up(collector.send(feed[220:]))
    assert_same_rows(job.result(), run_sql(load_equivalent_sql(ready_made), odd_dir))
    if job_class is windows.SlidingCounts:
        late_filter = "date IS NULL OR epoch_us(fetched_at) - epoch_us(date) > 3600e6"
        expected = run_sql(
            f"SELECT DISTINCT * FROM tweet_feed WHERE {late_filter}", odd_dir
        )
        assert_same_rows(job.set_aside.read(), expected)


def test_ingests_files_exactly_once_after_failure_and_restart(
    spark, odd_dir, workspace, tmp_path
):
    def write_and_stream(exports):
        for export in exports:
            if export["content"] is not None:
                (tmp_path / f"n{export['file_id']}.csv").write_bytes(
                    export["content"].encode()
                )
        return create_job().watch()

    def create_job():
        return ingest.FileIngest(workspace.database, workspace.folder, str(tmp_path))

    exports = pq.read_table(f"{odd_dir}/export_files.parquet").to_pylist()
    create_job().catch_up(write_and_stream(exports[0::3]))
    fail_after_batch_write(create_job(), write_and_stream(exports[1::3]))
    job = create_job().catch_up(write_and_stream(exports[2::3]))
    assert_same_rows(
        job.result(), run_sql(load_equivalent_sql(ingest.stream_file_ingest), odd_dir)
    )

    reasons = [
        row.reason for row in read_rejected_files(spark, workspace.folder).collect()
    ]
    assert sorted(reasons) == ["bad_records"] * 3 + ["empty"]


def test_streams_sharing_a_table_do_not_overwrite_each_other(workspace, tmp_path):
    for name in ("one", "two"):
        (tmp_path / name / "sub folder").mkdir(parents=True)
        (tmp_path / name / "sub folder" / "100%+é.csv").write_text(export({"id": name}))
        job = ingest.FileIngest(
            workspace.database, f"{tmp_path}/{name}_job", f"{tmp_path}/{name}"
        )
        job.catch_up(job.watch())
    assert sorted(row.id for row in job.tweets.read().collect()) == ["one", "two"]


def test_running_ingest_reports_rejected_files(spark, workspace, tmp_path):
    (tmp_path / "_unseen.csv").write_text(export({"id": "1"}))
    (tmp_path / "a bad one.csv").write_text(export({"retweets": "12k"}))
    job = ingest.FileIngest(workspace.database, workspace.folder, str(tmp_path))
    query = job.start(job.watch(), every="100 milliseconds")
    try:
        query.processAllAvailable()
        rejected = read_rejected_files(spark, workspace.folder).select(
            "file_name", "reason"
        )
        assert dict(rejected.collect()) == {
            "_unseen.csv": "hidden",
            "a bad one.csv": "bad_records",
        }
    finally:
        query.stop()


def test_reads_file_with_old_modification_time(spark, workspace, collector):
    job = counts.LiveCounts(spark, workspace.folder).catch_up(
        collector.say(("04-01", "#ab"))
    )
    collector.say(("04-01", "#ab"))
    os.utime(collector.folder / "1.parquet", (1e9, 1e9))
    assert job.catch_up(collector.stream).result().first()["count"] == 2


def test_running_stream_updates_output_table(spark, workspace, collector):
    job = counts.LiveCounts(spark, workspace.folder)
    query = job.start(collector.stream, every="100 milliseconds")
    try:
        for expected in (1, 2):
            collector.say(("04-01", "#ab"))
            # The first call may return based on a directory listing from before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert job.result().first()["count"] == expected
    finally:
        query.stop()


def test_top_k_index_evicts_outranked_tag(spark, workspace, collector):
    job = counts.LiveIndex(spark, workspace.folder, k=1)
    job.catch_up(collector.say(("04-01", "#early #late"), ("04-01", "#early")))
    assert job.result().collect() == [("early", 2)]
    job.catch_up(collector.say(("04-01", "#late"), ("04-01", "#late")))
    assert job.result().collect() == [("late", 3)]


def test_late_rows_retract_spike_alert(spark, workspace, collector):
    job = windows.SpikeAlerts(spark, workspace.folder)
    assert (
        job.catch_up(collector.say(("04-01 11:00:00", "#ab" * 6))).result().count() == 1
    )
    assert (
        job.catch_up(collector.say(("04-01 10:59:59", "#ab" * 3))).result().count() == 0
    )


def test_late_row_merges_two_sessions(spark, workspace, collector):
    job = windows.TagSessions(spark, workspace.folder)
    job.catch_up(collector.say(("04-01 10:00:00", "#ab"), ("04-01 11:00:00", "#ab")))
    assert [row.deliveries for row in job.result().collect()] == [1, 1]
    job.catch_up(collector.say(("04-01 10:30:00", "#ab")))
    assert [row.deliveries for row in job.result().collect()] == [3]


def test_session_spans_midnight(spark, workspace, collector):
    job = windows.TagSessions(spark, workspace.folder)
    times = ["04-01 23:00:00", "04-01 23:30:00", "04-02", "04-02 00:30:00.1"]
    job.catch_up(collector.say(*((time, "#ab") for time in times)))
    assert sorted(row.deliveries for row in job.result().collect()) == [1, 3]


def test_compaction_and_batch_replay_preserve_results(spark, tmp_path):
    def open_table():
        columns = {"key": "key int", "values": "added bigint, newest bigint"}
        return BatchTable(
            spark,
            str(tmp_path),
            **columns,
            merge={"added": F.sum},
            part=F.col("key"),
            fan_in=2,
        )

    def write_batch(table, key, batch_id):
        batch_df = spark.sql(
            f"SELECT {key} AS key, 10L AS added, {batch_id}L AS newest"
        )
        table.write(batch_df, batch_id)

    def list_batch_dirs(partition):
        return sorted(path.name for path in tmp_path.glob(f"part={partition}/piece=*"))

    table = open_table()
    write_batch(table, 2, 0)
    for batch_id in (1, 2, 3, 3, 4, 5, 5):
        write_batch(table, 1, batch_id)
        assert table.read(parts=[1]).collect() == [(1, 10 * batch_id, batch_id)]
    assert sorted(table.read(before=5).collect()) == [(1, 40, 4), (2, 10, 0)]
    assert (list_batch_dirs(1), list_batch_dirs(2)) == (
        ["piece=1_4_2", "piece=5_5_0"],
        ["piece=0_0_0"],
    )
    assert all("part=2" in path for path in table.read(parts=[2]).inputFiles())

    reopened_table = open_table()
    for batch_id in (5, 6, 7):
        write_batch(reopened_table, 1, batch_id)
    assert reopened_table.read(parts=[1]).collect() == [(1, 70, 7)]
