"""Check tag embeddings and synonyms against dense reference results and shuffle size limits."""

import random
import string
import uuid

import numpy as np
import pytest

from tagtide.models import embeddings
from tagtide.operators import balance, sparse
from tagtide.runtime import scratch
from tagtide.runtime.session import session_settings
from tests.builders import get_physical_plan, posts_from_texts

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def texts():
    # Synthetic data: random words, with a few frequent tags and many rare ones.
    rng = random.Random(3)
    words = ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(150)]
    tag_triples = [
        (rng.randrange(10), rng.randrange(900), rng.randrange(900)) for _ in range(700)
    ]
    return [
        " ".join([*(f"#tag{n}" for n in tag_ids), *rng.sample(words, 4)])
        for tag_ids in tag_triples
    ]


@pytest.fixture(scope="module")
def profiles(spark, texts):
    return embeddings.build_tag_profiles(posts_from_texts(spark, [*texts, "#alone"]))


def measure_shuffle_bytes(spark, action):
    """Return the shuffle bytes written by ``action`` with automatic broadcast joins disabled."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        with session_settings(spark, NO_AUTOMATIC_BROADCAST):
            action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    ]
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
    )


def single_shuffle_bytes(df):
    return measure_shuffle_bytes(df.sparkSession, df.repartition("hashtag").collect)


def test_embedding_costs_less_than_four_profile_shuffles(spark, profiles):
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: embeddings.embed_tags(profiles).collect()
    )
    assert 0 < shuffle_bytes < 4 * single_shuffle_bytes(profiles)


def test_profiles_are_exact_for_frequent_and_rare_tokens(spark, texts, monkeypatch):
    monkeypatch.setattr(balance, "FREQUENT_KEYS", 40)
    contexts = {frozenset(text.split()) for text in texts}
    tokens = sorted(set().union(*contexts))
    incidence = np.array(
        [[token in context for token in tokens] for context in contexts], float
    )
    counts = incidence[:, [token[0] == "#" for token in tokens]].T @ incidence
    expected_counts = np.outer(counts.sum(axis=1), counts.sum(axis=0)) / counts.sum()
    weights = np.log((counts + 1) / (expected_counts + 1)).clip(0) * (
        1 - np.eye(*counts.shape)
    )
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)
    rows = sorted(
        embeddings.build_tag_profiles(posts_from_texts(spark, texts * 2)).collect()
    )
    assert [row[:3] for row in rows] == [
        (tokens[tag_idx][1:], counts[tag_idx, tag_idx], tokens[token_idx])
        for tag_idx, token_idx in np.argwhere(counts)
    ]
    assert [row.weight for row in rows] == pytest.approx(weights[counts > 0], abs=1e-12)


@pytest.mark.parametrize("hubs", [0, 1, 7, 1000])
def test_sparse_products_match_dense_for_any_hub_count(spark, monkeypatch, hubs):
    limits = {"MIN_HUB_CELLS": 1, "_CELLS_PER_BATCH": 50, "_MAX_BUCKET_CELLS": 150}
    for name, value in {"MAX_HUBS": hubs, **limits}.items():
        monkeypatch.setattr(sparse, name, value)
    rng = np.random.default_rng(0)
    matrix = rng.random((30, 40)) * (rng.random((30, 40)) < 0.3)
    transform = rng.random((2, 2))
    # The densest row and the densest column have no entry at their intersection.
    matrix[0], matrix[:, 0], matrix[0, 0] = 1, 1, 0
    entries = [(str(i), str(j), float(matrix[i, j])) for i, j in np.argwhere(matrix)]
    row_axis, column_axis = sparse.materialize_matrix_axes(
        spark.createDataFrame(entries, ["a", "b", "weight"]), "a", "b"
    )
    initial_df = column_axis.table.selectExpr("*", "double(key) AS x", "double(1) AS y")
    first_product, _ = sparse.Vectors.of(
        column_axis, row_axis, ["x", "y"], initial_df
    ).multiplied()
    second_product, gram = first_product.rotated(transform).multiplied()
    expected = matrix @ np.column_stack([np.arange(40), np.ones(40)]) @ transform
    actual = {
        int(key): vector for key, *vector in second_product.to_frame("b").collect()
    }
    assert gram == pytest.approx(expected.T @ expected, rel=1e-12)
    assert np.array([actual[n] for n in range(40)]) == pytest.approx(
        matrix.T @ expected, rel=1e-12
    )


@pytest.mark.parametrize("buckets", [3, 65])
def test_bucketed_tables_join_without_a_shuffle_and_leave_no_catalog_entry(
    spark, buckets
):
    tables_before = spark.catalog.listTables()
    left_df, right_df = (
        scratch.materialize_bucketed(spark.range(n), "id", buckets) for n in (9, 5)
    )
    joined_df = left_df.join(right_df.groupBy("id").count().hint("merge"), "id")
    assert sorted(joined_df.collect()) == [(n, 1) for n in range(5)]
    assert (
        "Exchange" not in get_physical_plan(joined_df)
        and spark.catalog.listTables() == tables_before
    )


def test_synonyms_are_found_without_shuffling_every_pair_of_tags(spark, profiles):
    query_tags = [f"tag{n}" for n in range(50)]
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: embeddings.find_synonyms(profiles, query_tags).collect()
    )
    assert 0 < shuffle_bytes < 4 * single_shuffle_bytes(profiles)


@pytest.mark.parametrize("k", [5, 1000])
def test_synonyms_match_brute_force_search(profiles, monkeypatch, k):
    monkeypatch.setattr(embeddings, "_SOUGHT_AT_ONCE", 8)
    weights, shrinkage_factors = {}, {}
    for tag, context_count, token, weight in profiles.collect():
        weights.setdefault(tag, {})[token] = weight
        shrinkage_factors[tag] = context_count / (
            context_count + embeddings.SIMILARITY_SHRINKAGE
        )

    def similarity(tag, candidate):
        cosine = sum(
            w * weights[tag].get(token, 0) for token, w in weights[candidate].items()
        )
        return round(cosine * shrinkage_factors[candidate], 9)

    query_tags = sorted(weights.keys() & {f"tag{n}" for n in range(5, 20)})
    expected = []
    for tag in query_tags:
        candidates = [
            candidate for candidate in weights if f"#{candidate}" not in weights[tag]
        ]
        ranked = sorted(
            (-similarity(tag, candidate), candidate) for candidate in candidates
        )[:k]
        expected += [
            (tag, rank, candidate, -score)
            for rank, (score, candidate) in enumerate(ranked, 1)
        ]
    assert (
        sorted(embeddings.find_synonyms(profiles, [*query_tags, "alone"], k).collect())
        == expected
    )
