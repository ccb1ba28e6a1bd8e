"""Tests for filtering and deduplicating rows by a key list, with broadcast and shuffle joins."""

from collections import Counter

import pytest

from tagtide.llm.columns import document_key, once_per_key, without_keys
from tagtide.operators import balance
from tagtide.runtime.session import session_settings
from tests.builders import get_physical_plan
from tests.llm.corpus import assert_clashing_columns_kept, table, with_clashing_columns

LISTED_DOCS = [(1, "a"), (None, "a"), (2, None), (None, None)]
OTHER_DOCS = [(1, "b"), (None, "b"), (2, ""), (3, "a")]


@pytest.fixture(autouse=True)
def only_measured_broadcasts(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def select_document_keys(spark, docs):
    return table(spark, docs).select(document_key())


@pytest.mark.parametrize("broadcast_bytes", [balance.MAX_BROADCAST_BYTES, 0])
@pytest.mark.parametrize(
    "choose, left",
    [(without_keys, OTHER_DOCS), (once_per_key, LISTED_DOCS + OTHER_DOCS)],
)
def test_key_matching_is_null_safe(spark, monkeypatch, broadcast_bytes, choose, left):
    monkeypatch.setattr(balance, "MAX_BROADCAST_BYTES", broadcast_bytes)
    input_df = with_clashing_columns(table(spark, LISTED_DOCS * 3 + OTHER_DOCS))
    result_df = choose(
        input_df, document_key(), select_document_keys(spark, LISTED_DOCS)
    )
    assert ("BroadcastExchange" in get_physical_plan(result_df)) == bool(
        broadcast_bytes
    )
    assert result_df.dtypes == input_df.dtypes
    rows = result_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(left)
    assert_clashing_columns_kept(rows)


@pytest.mark.parametrize("choose", [without_keys, once_per_key])
def test_empty_key_list_returns_input_unchanged(spark, choose):
    input_df = table(spark, OTHER_DOCS)
    assert choose(input_df, document_key(), select_document_keys(spark, [])) is input_df


def test_small_key_list_removes_rows_without_shuffle(spark):
    result_df = without_keys(
        table(spark, LISTED_DOCS + OTHER_DOCS),
        document_key(),
        select_document_keys(spark, LISTED_DOCS),
    )
    assert "hashpartitioning" not in get_physical_plan(result_df)
