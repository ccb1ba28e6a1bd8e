"""Test shard assignment and that the Feistel shuffle is an invertible permutation."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from tagtide.llm.jobs import shard_layout
from tagtide.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    sample_rows,
    table,
    with_clashing_columns,
)


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@given(st.integers(0, 3000), st.integers(-5, 2**64))
def test_forward_permutes_and_backward_inverts(size, seed):
    permutation = FeistelPermutation(size, seed)
    positions = permutation.forward(np.arange(size))
    assert sorted(positions) == list(range(size))
    assert permutation.backward(positions).tolist() == list(range(size))


def test_positions_are_uncorrelated_with_input_and_across_seeds():
    indices = np.arange(10_000)
    positions_a, positions_b = (
        FeistelPermutation(10**13, seed).forward(indices) for seed in (0, 1)
    )
    assert (
        abs(np.corrcoef([indices, positions_a, positions_b]) - np.eye(3)).max() < 0.04
    )


def test_edge_case_slot_assignment_is_invertible_and_independent_of_partitioning(spark):
    docs = [(n, "x" * n) for n in range(60)] + [(7, "same")] * 40
    docs += [(None, None), (99, "y" * 10**6)]
    input_df = with_clashing_columns(table(spark, docs), "shard")
    rows = assign_shards(input_df, ["doc_id", "text"], 7).collect()
    assert len(rows) == len(docs)
    assert_balanced_and_contiguous(rows, 7)
    assert_clashing_columns_kept(rows)

    sorted_docs = sorted(docs, key=lambda doc: (-1, "") if doc[0] is None else doc)
    indices = FeistelPermutation(len(docs)).backward(
        [row.slot * 7 + row.shard for row in rows]
    )
    assert [sorted_docs[index] for index in indices] == [
        (row.doc_id, row.text) for row in rows
    ]
    assert set(
        assign_shards(input_df.repartition(5), ["doc_id", "text"], 7).collect()
    ) == set(rows)


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(spark.range(100), ["id"], 3), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        slot for f in files for slot in pq.read_table(f)["slot"].to_pylist()
    ] == list(range(33))


def test_sample_report_has_balanced_shards_and_expected_metadata(spark, sample_dir):
    rows = shard_layout(spark, sample_dir).collect()
    assert_balanced_and_contiguous(rows, 16)
    assert {
        (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    } == {
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in sample_rows(sample_dir, "documents", "doc_id", "text")
    }
