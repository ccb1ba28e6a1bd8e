"""Test BWT merging against sorted suffixes, and substring deduplication against brute force."""

import hashlib
import os
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tagtide.llm import bwt
from tagtide.llm.jobs import repeated_passages
from tagtide.llm.repeats import remove_duplicate_substrings
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    random_text,
    sample_rows,
    table,
    with_clashing_columns,
)

STRINGS = st.lists(
    st.text("ab\0é", max_size=25).map(str.encode), min_size=1, max_size=4
)


def brute_force_remove_repeats(docs, length):
    """Remove previously seen byte windows, returning the removed spans and kept bytes per ID."""
    seen, expected = set(), {}
    for doc_id, text in sorted(
        set(docs), key=lambda doc: -1 if doc[0] is None else doc[0]
    ):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        expected[doc_id] = [
            match.span() for match in re.finditer(b"x+", removed_mask)
        ], kept_bytes
    return expected


def assert_matches_brute_force(rows, docs, length):
    expected = brute_force_remove_repeats(docs, length)
    assert len(rows) == len(docs)
    for row in rows:
        assert (list(map(tuple, row.removed_spans)), bytes(row.kept_bytes)) == expected[
            row.doc_id
        ]


@given(st.lists(STRINGS, min_size=1, max_size=4))
def test_merged_shards_match_bwt_of_all_strings(shards):
    strings = [string for shard in shards for string in shard]
    suffixes = sorted(
        (s[offset:], i, offset)
        for i, s in enumerate(strings)
        for offset in range(len(s) + 1)
    )
    merged = bwt.merge([bwt.transform(shard) for shard in shards], depth=60)

    assert merged.symbols.tobytes() == bwt.transform(strings)
    assert list(zip(merged.string, merged.offset)) == [
        suffix[1:] for suffix in suffixes
    ]
    lcp = [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    assert merged.common.tolist() == [0, *lcp]


@given(st.lists(STRINGS, min_size=1, max_size=3), st.integers(1, 6))
def test_depth_limited_merge_sorts_suffixes_by_prefix(shards, depth):
    strings = [string for shard in shards for string in shard]
    merged = bwt.merge([bwt.transform(shard) for shard in shards], depth)
    prefixes = [
        strings[i][offset : offset + depth]
        for i, offset in zip(merged.string, merged.offset)
    ]
    assert prefixes == sorted(prefixes)
    lcp = [len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])]
    assert merged.common.tolist() == [0, *lcp]


def test_handles_edge_case_documents(spark):
    passage = random_text(1, 40)
    long_text = random_text(2, 45_000)
    docs = [
        (5, f"{random_text(3, 30)} {passage} {random_text(4, 30)}"),
        (3, f"é{passage}ü"),
        (3, f"é{passage}ü"),
        (None, passage[:120]),
        (6, passage[150:249]),
        (7, passage[150:250]),
        (8, None),
        (9, ""),
        (10, "a" * 1000),
        (11, "日本" * 90),
        (12, f"{long_text} {long_text[131_000:131_300]}"),
        (13, random_text(5, 10)),
        (14, random_text(6, 10)),
        (15, random_text(5, 10) + random_text(6, 10)),
    ]
    rows = remove_duplicate_substrings(
        with_clashing_columns(table(spark, docs), "kept_bytes")
    ).collect()
    assert_matches_brute_force(rows, docs, 100)
    assert_clashing_columns_kept(rows)


@pytest.mark.parametrize(("length", "crowd"), [(100, 2), (11, 3), (1, 4096)])
def test_splitting_skewed_anchors_preserves_results(spark, length, crowd):
    rng = random.Random(length)
    fragments = ["".join(rng.choices("abc", k=rng.randint(1, 70))) for _ in range(7)]
    docs = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 12)))) for n in range(80)
    ]
    assert_matches_brute_force(
        remove_duplicate_substrings(table(spark, docs), length, crowd).collect(),
        docs,
        length,
    )


def test_very_long_duplicate_is_removed_entirely(spark):
    text = random_text(1, 500_000)
    result_df = remove_duplicate_substrings(
        table(spark, [(1, text), (2, text)])
    ).select("doc_id", "removed_spans")
    assert dict(result_df.collect()) == {1: [], 2: [(0, len(text))]}


def test_deduplicates_passage_across_texts_with_same_id(spark):
    passage = random_text(1, 40)
    rows = remove_duplicate_substrings(
        table(spark, [(1, f"x{passage}"), (1, f"y{passage}")])
    ).collect()
    assert sorted(len(row.kept_bytes) for row in rows) == [1, len(passage) + 1]


def test_sample_report_matches_brute_force(spark, sample_dir):
    expected = brute_force_remove_repeats(
        sample_rows(sample_dir, "documents", "doc_id", "text"), 100
    )
    rows = repeated_passages(spark, sample_dir).collect()
    assert {
        r.doc_id: (r.n_spans, r.n_bytes - r.n_removed, r.kept_sha256) for r in rows
    } == {
        doc_id: (len(spans), len(kept_bytes), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, (spans, kept_bytes) in expected.items()
    }
