"""Test PII detection against reference regexes, and term redaction on corpora with known counts.

All names, addresses and numbers in these tests are synthetic.
"""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.llm.identifiers import KINDS, find_identifiers
from tagtide.llm.jobs import personal_data
from tagtide.llm.sanitising import SanitisationPolicy, sanitise
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    sample_rows,
    table,
    with_clashing_columns,
)

FRAGMENTS = [
    "a",
    "_",
    "@",
    "b.c",
    ".",
    " ",
    "-",
    "+",
    "(",
    "1",
    "25",
    "256",
    "1.2.",
    "4111 1111 ",
]
FRAGMENTS += ["4111111111111111", "+1 (555) 010", "é", "\n"]
FILLER = "write to us at home about the news "


def reference_regex_spans(text):
    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def is_luhn_valid(digits):
        weighted = (
            digit * (1 + position % 2)
            for position, digit in enumerate(reversed(digits))
        )
        return sum(value - 9 if value > 9 else value for value in weighted) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 14 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(extract_digits(m)) <= 15),
    ]
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(KINDS, rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert find_identifiers(text) == reference_regex_spans(text)


def test_finds_adjacent_email_addresses():
    assert find_identifiers("a@b.c_d@e.f") == [("email", 0, 5), ("email", 5, 11)]


@pytest.mark.parametrize("unit", ["a", "9", "a@", "+1 ", "999."])
def test_long_runs_are_scanned_in_linear_time(unit):
    assert find_identifiers(unit * 300_000 + "@") == []


def test_quasi_identifiers_are_generalised_or_redacted(spark):
    pii_texts = [
        f"{n} Quorvath of Lindale writes from q@example.org"
        for n in ("Dr", "Mx", "Prof")
    ]
    clean_texts = [f"{n} Linton writes of news from the town" for n in range(200)]
    duplicates = ["Zephrine at 10.0.0.1"] * 30
    texts = [*pii_texts, *clean_texts, *duplicates, "😀 +1 (555) 010-0199", None, ""]
    input_df = with_clashing_columns(
        table(spark, [(None, text) for text in texts]), "pii_spans"
    )

    rows = sanitise(input_df).collect()
    result = {row.text: row for row in rows}
    assert len(rows) == len(texts)
    assert (
        result[pii_texts[0]].sanitised_text
        == "Dr [REMOVED] of lin* writes from [EMAIL]"
    )
    assert result[pii_texts[0]].pii_spans == [
        ("term", 3, 11),
        ("term", 15, 22),
        ("email", 35, 48),
    ]
    # "at" is also redacted because it only occurs with that IP address in this corpus.
    assert result[duplicates[0]].sanitised_text == "[REMOVED] [REMOVED] [IP]"
    assert result["😀 +1 (555) 010-0199"].pii_spans == [("phone", 2, 19)]
    for clean_text in (*clean_texts, None, ""):
        assert (result[clean_text].sanitised_text, result[clean_text].pii_spans) == (
            clean_text,
            [],
        )
    assert_clashing_columns_kept(rows)


def sanitise_texts(spark, texts):
    """Map each text to its sanitised form, using a corpus where ``FILLER`` words are frequent."""
    rows = sanitise(table(spark, list(enumerate([*texts, *[FILLER] * 500])))).collect()
    return {row.text: row.sanitised_text for row in rows if row.text != FILLER}


@pytest.mark.parametrize("copies", [1, 2, 40])
def test_redacts_name_near_rare_email_and_keeps_incidental_words(spark, copies):
    expected = {
        "write to Quorvath at q@example.org about the blorpish news": (
            "write to [REMOVED] at [EMAIL] about the blorpish news"
        ),
        "write to Zephrine at z@example.org": "write to [REMOVED] at [EMAIL]",
        "news about Zephrine at z@example.org": "news about [REMOVED] at [EMAIL]",
        "write to Ulmbrecht at u@example.org": "write to [REMOVED] at [EMAIL]",
        "write to u@example.org": "write to [EMAIL]",
    }
    assert sanitise_texts(spark, list(expected) * copies) == expected


def test_redacts_name_regardless_of_distance_from_email(spark):
    def build_message(heading, filler_count, signature):
        return f"{heading} {FILLER * filler_count}{signature}"

    expected = {
        build_message("Yarrowick Snerdly", 9, "j.yarrowick@example.org"): (
            build_message("[REMOVED] Snerdly", 9, "[EMAIL]")
        )
    }
    for name, address, lengths in [
        ("Quorvath", "q@example.org", range(5, 105)),
        ("Zephrine", "z@example.org", range(100)),
        ("ulmbrecht", "u@example.org", (8, 9)),
    ]:
        expected |= {
            build_message(name, n, address): build_message("[REMOVED]", n, "[EMAIL]")
            for n in lengths
        }
    assert sanitise_texts(spark, expected) == expected


@pytest.mark.parametrize(
    ("max_disclosure", "expected"),
    [(0.76, "insulin"), (0.74, "hormone"), (0.49, "medicine")],
)
def test_disclosure_threshold_controls_generalisation_level(
    spark, max_disclosure, expected
):
    # The name carries 4 bits of information. "insulin" discloses 3, "hormone" 2 and "medicine" 0.
    texts = [f"Ann Vale takes insulin {n}" for n in range(4)]
    texts += ["takes insulin"] * 4 + ["takes cortisol"] * 8 + ["takes medicine"] * 48
    taxonomy = {"insulin": "hormone", "cortisol": "hormone", "hormone": "medicine"}
    policy = SanitisationPolicy(max_disclosure, names=["ann vale"], taxonomy=taxonomy)
    rows = (
        sanitise(table(spark, list(enumerate(texts))), policy)
        .orderBy("doc_id")
        .collect()
    )
    assert rows[0].sanitised_text == f"[NAME] takes {expected} 0"
    assert [row.sanitised_text for row in rows[4:]] == texts[4:]


def test_sample_report_matches_reference_regexes(spark, sample_dir):
    texts = dict(sample_rows(sample_dir, "documents", "doc_id", "text"))
    rows = personal_data(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.n_card for row in rows)
    for row in rows:
        spans = reference_regex_spans(texts[row.doc_id])
        span_strings = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert [
            s for s in row.spans.split(",") if s and not s.startswith("term")
        ] == span_strings
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans) for kind in KINDS
        )
        assert spans or not row.spans
