"""Test language identification accuracy on held-out documents and rejection of unclassifiable text."""

import zlib

from tagtide.llm.jobs import document_languages
from tagtide.llm.language import fit_dictionaries, identify_languages
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    sample_rows,
    table,
    with_clashing_columns,
)

# Synthetic test sentences.
ENGLISH = "the weather in the north is cold and the children stay in the house with their books"
GERMAN = (
    "das wetter im norden ist kalt und die kinder bleiben mit ihren büchern im haus"
)
LABELLED_SCHEMA = "text string, lang string"


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labels = dict(sample_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = document_languages(spark, sample_dir).collect()
    assert len(rows) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    held_out_correct = [
        row.lang_pred == labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(held_out_correct) >= 0.95 * len(held_out_correct)
    assert sum(row.rejected for row in rows) <= 0.05 * len(rows)


def test_fit_is_bounded_deterministic_and_skips_unusable_rows(spark):
    rows = [(f"{ENGLISH} {n}", "en") for n in range(50)] + [(GERMAN, "de")] * 50
    labelled_df = table(
        spark, [*rows, (None, "fr"), ("123", "es"), (ENGLISH, None)], LABELLED_SCHEMA
    )
    dictionaries = fit_dictionaries(labelled_df, excerpts=5, excerpt_chars=20)
    assert {lang: len(raw.decode()) for lang, raw in dictionaries.items()} == {
        "en": 106,
        "de": 22,
    }
    assert (
        fit_dictionaries(labelled_df.repartition(3), excerpts=5, excerpt_chars=20)
        == dictionaries
    )


def test_handles_edge_case_texts(spark):
    expected = {
        "THE CHILDREN STAY IN THE NORTH": ("en", False),
        "die kinder bleiben im norden": ("de", False),
        f"{ENGLISH} " * 50 + f"{GERMAN} " * 5000: ("de", False),
        "日本語": ("de", True),
        "12 + 3 = ½ _": ("und", True),
        "": ("und", True),
        None: ("und", True),
    }
    input_df = with_clashing_columns(
        table(spark, [(None, text) for text in expected] * 2), "score"
    )
    rows = identify_languages(
        input_df, {"en": ENGLISH.encode(), "de": GERMAN.encode()}
    ).collect()
    assert len(rows) == 2 * len(expected)
    assert all((row.lang_pred, row.rejected) == expected[row.text] for row in rows)
    assert all((row.score == 0) == row.rejected for row in rows)
    assert_clashing_columns_kept(rows)


def test_single_dictionary_can_reject_and_no_dictionaries_gives_undetermined(spark):
    input_df = table(spark, [(1, ENGLISH), (2, "日本語")])
    rows = (
        identify_languages(input_df, {"en": ENGLISH.encode()})
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.rejected) for row in rows] == [
        ("en", False),
        ("en", True),
    ]
    assert {row.lang_pred for row in identify_languages(input_df, {}).collect()} == {
        "und"
    }
