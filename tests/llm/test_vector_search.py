"""Compare vector-approximation (VA-file) search with brute-force k-NN."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tagtide.llm import vector_search
from tagtide.llm.jobs import nearest_vectors
from tagtide.llm.vector_search import VectorFile
from tagtide.runtime.scratch import materialize_with_count
from tests.llm.corpus import sample_rows, table, with_clashing_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors, query_stride, k):
    valid_vectors = [
        (vec_id, vector)
        for vec_id, vector in vectors
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    scores_by_query = {}
    for query_id, query in (row for row in valid_vectors if row[0] % query_stride == 0):
        for vec_id, vector in (row for row in valid_vectors if row[0] != query_id):
            score = sum(a * b for a, b in zip(query, vector))
            scores = scores_by_query.setdefault(query_id, {})
            scores[vec_id] = max(score, scores.get(vec_id, score))
    return sorted(
        (query_id, rank, vec_id, scores[vec_id])
        for query_id, scores in scores_by_query.items()
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda n: (-scores[n], n))[:k], 1
        )
    )


@pytest.mark.parametrize("bits", [1, 8])
def test_handles_ties_duplicates_and_edge_case_vectors_across_blocks(
    spark, monkeypatch, bits
):
    for name, limit in {
        "_SHARE_ROWS": 50,
        "_SLAB_BLOCKS": 2,
        "_SWEEP_GROWTH": 2,
    }.items():
        monkeypatch.setattr(vector_search, name, limit)
    vectors = list(
        enumerate(np.random.default_rng(0).integers(-4, 5, (200, 5)).tolist())
    )
    vectors += [(n, [4, 4, 4, 4, 4]) for n in range(200, 300)]
    vectors += [(300, [0] * 5), (310, []), (320, [9]), (321, [1] * 7), (321, [1] * 7)]
    vectors += [(330, [-9, n, 0, 0, 0]) for n in range(9)]
    vectors += [
        (340, None),
        (350, [1, None]),
        (360, [math.nan]),
        (370, [math.inf]),
        (None, [9]),
    ]
    input_df = with_clashing_columns(table(spark, vectors, VECTOR_SCHEMA), "score")
    index = VectorFile.build(input_df, max_k=3, bits=bits, block_rows=40)
    neighbours = index.search(
        input_df.filter("vec_id % 10 = 0"), k=3, block_rows=16
    ).collect()
    assert sorted(map(tuple, neighbours)) == brute_force_knn(vectors, 10, 3)


def test_earlier_passes_prune_most_blocks_before_bounds_are_stored(spark, monkeypatch):
    row_counts = []
    original_bounds = VectorFile._bounds

    def spy_on_bounds(*args):
        bounds_df, count = materialize_with_count(original_bounds(*args))
        row_counts.append(count)
        return bounds_df

    monkeypatch.setattr(vector_search, "_SLAB_BLOCKS", 2)
    monkeypatch.setattr(VectorFile, "_bounds", spy_on_bounds)
    vectors = list(
        enumerate(np.random.default_rng(1).integers(-99, 100, (4096, 8)).tolist())
    )
    input_df = table(spark, vectors, VECTOR_SCHEMA)
    index = VectorFile.build(input_df, max_k=3, block_rows=32)
    neighbours = index.search(input_df.filter("vec_id % 128 = 0"), k=3).collect()
    assert sorted(map(tuple, neighbours)) == brute_force_knn(vectors, 128, 3)
    assert len(row_counts) == 3 and sum(row_counts) < len(neighbours) * index.blocks / 4


def test_handles_fewer_than_k_vectors(spark):
    input_df = table(spark, [(0, [1.0]), (1, [-2.0])], VECTOR_SCHEMA)
    neighbours = VectorFile.build(input_df, max_k=5).search(input_df, k=5).collect()
    assert sorted(map(tuple, neighbours)) == [(0, 1, 1, -2.0), (1, 1, 0, -2.0)]


def test_reranking_stops_early_once_top_k_is_final():
    # The last embedding is null, so reading it would fail.
    candidates = pa.table(
        {
            "query_no": [0] * 3,
            "query": [[1.0]] * 3,
            "vec_id": [1, 2, 3],
            "ceiling": [9.0, 8.0, 6.9],
            "embedding": [[5.0], [7.0], None],
        }
    )
    assert vector_search._rerank_candidates(candidates, k=1)["vec_id"].to_pylist() == [
        2
    ]


def test_sample_report_matches_brute_force(spark, sample_dir):
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in sample_rows(
            sample_dir, "embeddings", "vec_id", "embedding"
        )
    ]
    result_df = nearest_vectors(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert sorted(map(tuple, result_df.collect())) == brute_force_knn(vectors, 50, 5)
