"""Compare positional index matches with a brute-force sliding window scan."""

import hashlib
import re
from collections import defaultdict

import pytest

from tagtide.llm.decontamination import (
    extract_benchmark_phrases,
    drop_contaminated,
    find_phrases,
    mark_contamination,
    build_inverted_index,
)
from tagtide.llm.jobs import benchmark_overlap
from tagtide.operators import balance
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    random_words,
    random_text,
    sample_rows,
    table,
    with_clashing_columns,
)


def reference_tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_matches(docs, items):
    """Return the word count, matched positions and benchmark item IDs for each text."""
    item_ids_by_phrase = defaultdict(set)
    for item_id, text in items:
        words = reference_tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_phrase[words[start : start + 10]].add(item_id)
    lengths = set(map(len, item_ids_by_phrase))
    expected = {}
    for _, text in docs:
        words = reference_tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (window := words[start : start + length]) in item_ids_by_phrase:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_phrase[window]
        expected[text] = len(words), sorted(hit_positions), sorted(matched_ids - {None})
    return expected


@pytest.mark.parametrize("broadcast_bytes", [balance.MAX_BROADCAST_BYTES, 0])
def test_handles_edge_case_documents_and_benchmark_items(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(balance, "MAX_BROADCAST_BYTES", broadcast_bytes)
    question = random_words(1, 14)
    items = [
        (10, " ".join(question)),
        (10, " ".join(question)),
        (9, " ".join(question[2:12])),
        (2, "Été x_1"),
        (3, "lone"),
        (4, "la la la"),
        (5, None),
        (6, "?!"),
        (7, "never seen"),
        (None, "no name"),
    ]
    docs = [
        (1, ", ".join(question).upper()),
        (2, " ".join(question[:9])),
        (3, f"{random_text(2, 30_000)} {' '.join(question[1:11])}"),
        (4, "été x 1; ÉTé X-1"),
        (5, "la la lone la la la la"),
        (5, "la la lone la la la la"),
        (5, "lone"),
        (None, "has no name, never"),
        (6, None),
        (7, ""),
    ]
    input_df = with_clashing_columns(table(spark, docs), "contaminated")
    benchmark_df = with_clashing_columns(
        table(spark, items, "item_id long, text string")
    )
    rows = mark_contamination(input_df, benchmark_df).collect()
    expected = brute_force_matches(docs, items)
    assert len(rows) == len(docs)
    for row in rows:
        assert (row.n_words, row.hit_positions, row.item_ids) == expected[row.text]
        assert row.contaminated == (row.doc_id not in (2, 6, 7))
    assert_clashing_columns_kept(rows)

    clean_df = drop_contaminated(input_df.union(input_df), benchmark_df)
    assert clean_df.dtypes == input_df.dtypes
    assert sorted(clean_df.collect()) == sorted(
        input_df.filter("doc_id in (2, 6, 7)").collect() * 2
    )


def test_slop_finds_inserted_and_swapped_words(spark):
    texts = ["a b c d", "a b x c d", "a c b d", "a b x x c d", "b c d b c d"]
    index = build_inverted_index(table(spark, list(enumerate(texts))))
    phrases = extract_benchmark_phrases(
        table(spark, [(1, "a b c d")], "item_id long, text string")
    )
    matches = find_phrases(index, phrases, slop=1).collect()
    assert sorted(
        (row.doc.doc_id, sorted(row.positions), row.exact) for row in matches
    ) == [
        (0, [0, 1, 2, 3], True),
        (1, [0, 1, 3, 4], False),
        (2, [0, 1, 2, 3], False),
    ]


def test_empty_benchmark_flags_no_documents(spark):
    empty_df = table(spark, [], "item_id long, text string")
    (row,) = mark_contamination(table(spark, [(1, "two words")]), empty_df).collect()
    assert (row.n_words, row.item_ids, row.contaminated) == (2, [], False)
    assert drop_contaminated(table(spark, [(1, "two words")]), empty_df).count() == 1


def test_sample_report_matches_brute_force(spark, sample_dir):
    docs = sample_rows(sample_dir, "documents", "doc_id", "text")
    matches = brute_force_matches(
        docs, sample_rows(sample_dir, "benchmark", "item_id", "text")
    )
    expected = []
    for doc_id, text in docs:
        n_words, hit_positions, item_ids = matches[text]
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert any(row[-1] for row in expected)
    assert sorted(map(tuple, benchmark_overlap(spark, sample_dir).collect())) == sorted(
        expected
    )
