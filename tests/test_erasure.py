"""Tests for account erasure: physical deletion, idempotency and recovery after an interruption."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tagtide.plans.erasure import erase_accounts
from tagtide.plans.refresh import RefreshPipeline
from tagtide.sinks.tables import COUNTS, TWEETS, Database
from tests.builders import at, make_df, interrupt_rewrite

NOW = at("04-12")
POSTS = [
    {"id": "1", "user_name": "bot", "date": at("03-01"), "text": "#ad #both"},
    {"user_name": "bot", "text": "#ad"},
    {"id": "2", "user_name": "ann", "date": at("03-02"), "text": "RT @bot: #ad"},
    {"id": "2", "user_name": "ann", "date": at("03-02"), "text": "RT @Bot: #both"},
    {"id": "3", "date": at("03-03"), "text": "no RT @bot: #other"},
]


@pytest.mark.parametrize("stop_at", [None, TWEETS.name, COUNTS.name])
def test_erasure_removes_rows_from_all_files(spark, tmp_path, monkeypatch, stop_at):
    database = Database(spark, f"erased_{stop_at}".lower(), str(tmp_path / "tables"))
    tweets = database.table(TWEETS)
    pipeline = RefreshPipeline(database, str(tmp_path / "export"))
    tweets.replace(make_df(spark, "tweets", POSTS))
    pipeline.from_posts(tweets.read(), NOW)
    accounts_df = make_df(
        spark, "tweets", [{"user_name": name} for name in ("bot", "bot", "", None)]
    )

    def erase_and_list_files():
        erase_accounts(database, accounts_df.select("user_name"), pipeline.index, NOW)
        return set(Path(tmp_path).rglob("*.parquet"))

    if stop_at:
        interrupt_rewrite(monkeypatch, stop_at, erase_and_list_files)
    files = erase_and_list_files()
    rows = [row for path in files for row in pq.ParquetFile(path).read().to_pylist()]
    assert sorted(row["text"] for row in rows if "text" in row) == [
        p["text"] for p in POSTS[3:]
    ]
    stored_counts = {row["hashtag"]: row["count"] for row in rows if "count" in row}
    indexed_counts = dict(pipeline.index.read().select("doc_id", "count").collect())
    assert stored_counts == indexed_counts == {"both": 1, "other": 1}
    assert tweets.read().count() == 2 and erase_and_list_files() == files
