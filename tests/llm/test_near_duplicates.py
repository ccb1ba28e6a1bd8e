"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tagtide.llm import near_duplicates
from tagtide.llm.jobs import near_duplicate_groups
from tagtide.llm.minhash import CirculantMinHash, hash_shingles
from tagtide.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    random_words,
    random_text,
    sample_rows,
    table,
    with_clashing_columns,
)


def brute_force_deduplicate(docs, shingle_size, threshold_pct):
    """Map each document ID to its shingle count, its component's minimum ID and a kept flag."""
    shingles = {}
    for doc_id, text in docs:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[doc_id] = {
            b" ".join(words[start : start + shingle_size]) for start in starts
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        sizes = sorted((len(left), len(right)))
        if (
            sizes[0]
            and 100 * sizes[0] >= threshold_pct * sizes[1]
            and b not in groups[a]
        ):
            intersection_size = len(left & right)
            if 100 * intersection_size >= threshold_pct * (
                sum(sizes) - intersection_size
            ):
                groups.update(
                    dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
                )
    return {
        n: (len(shingles[n]), min(groups[n]), n == min(groups[n])) for n in shingles
    }


def results_by_doc_id(rows):
    return {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in rows}


def test_signature_matches_minima_over_circular_shifts_of_one_permutation():
    minhash = CirculantMinHash(bands=3, rows=4, bits=12)
    shingles = hash_shingles(random_text(1, 2500), 3)
    assert sorted(minhash.circle) == list(range(2**12))
    expected = [
        np.roll(minhash.circle, -k)[minhash.places(shingles)].min() for k in range(12)
    ]
    assert minhash.signature(shingles).tolist() == expected


def test_signature_and_band_collision_rates_follow_jaccard_similarity():
    minhash = CirculantMinHash.for_threshold(0.8, 1e-6)
    signature_matches = []
    band_matches = []
    for seed in range(300):
        words = random_words(seed, 100)
        left, right = (
            hash_shingles(" ".join(part), 1) for part in (words[:90], words[10:])
        )
        signature_matches.append(minhash.signature(left) == minhash.signature(right))
        band_matches.append(minhash.buckets(left) == minhash.buckets(right))
    assert abs(np.mean(signature_matches) - 0.8) < 0.01
    assert abs(np.mean(band_matches) - 0.8**5) < 0.02
    assert np.any(band_matches, axis=1).all()


def test_handles_edge_case_documents_and_threshold_boundary(spark):
    words = random_words(1, 22)
    long_text = random_text(2, 60_000)
    other_words = random_words(3, 21)
    docs = [
        (1, " ".join(words)),
        (2, " ".join(words[:19])),
        (3, " ".join(other_words)),
        (4, " ".join(other_words[:18])),
        (5, None),
        (6, ""),
        (7, " \t\n"),
        (8, "Two WORDS"),
        (9, "two\x0bwords "),
        (9, "two\x0bwords "),
        (10, "É"),
        (11, "é"),
        (12, long_text),
        (13, f"{long_text} and a tail"),
    ]
    input_df = with_clashing_columns(table(spark, docs), "kept")
    rows = group_near_duplicates(input_df, 3, 0.85).collect()
    assert len(rows) == len(docs)
    assert results_by_doc_id(rows) == brute_force_deduplicate(docs, 3, 85)
    assert [results_by_doc_id(rows)[n][1] for n in (2, 4, 6, 9, 11, 13)] == [
        1,
        4,
        6,
        8,
        11,
        12,
    ]
    assert_clashing_columns_kept(rows)


@pytest.mark.parametrize("limits", [{}, {"BLOCK_SHINGLES": 10_000, "MANY_STRAYS": 0}])
def test_chains_dense_clusters_and_boilerplate_match_brute_force(
    spark, monkeypatch, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(near_duplicates, name, limit)
    rng = random.Random(0)
    chain_words = random_words(1, 500)
    base_words = random_words(2, 100)
    texts = [chain_words[start : start + 100] for start in range(0, 400, 7)]
    for i in range(150):
        edited = list(base_words)
        for position in rng.sample(range(100), rng.randint(1, 3)):
            edited[position] = rng.choice(["red", "green"])
        texts += [edited, random_words(3, 85) + random_words(1000 + i, 15)]
    rng.shuffle(texts)
    docs = list(enumerate(map(" ".join, texts)))
    rows = group_near_duplicates(table(spark, docs)).collect()
    assert results_by_doc_id(rows) == brute_force_deduplicate(docs, 5, 80)


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    first = random_text(1, 50)
    second = random_text(2, 50)
    docs = [
        (None, first),
        (7, first),
        (7, first),
        (7, f"{first} more"),
        (None, second),
        (8, None),
    ]
    deduplicated = drop_near_duplicates(
        with_clashing_columns(table(spark, docs), "kept")
    ).collect()
    assert sorted(row.doc_id or 0 for row in deduplicated) == [0, 7, 8]
    assert {row.kept for row in deduplicated} == {"theirs"}


def test_sample_report_matches_brute_force(spark, sample_dir):
    expected = brute_force_deduplicate(
        sample_rows(sample_dir, "documents", "doc_id", "text"), 3, 85
    )
    assert (
        results_by_doc_id(near_duplicate_groups(spark, sample_dir).collect())
        == expected
    )
