"""Tests for chat formatting and round-trip parsing. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from tagtide.llm.chat import END, SEPARATOR, START, format_conversations
from tagtide.llm.jobs import audit_chat_format, chat_sequences
from tests.builders import get_physical_plan
from tests.llm.corpus import sample_rows, table, with_clashing_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_digests(turns):
    """Return each conversation's expected turn count and digest, and loss text length and digest."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    expected = set()
    for conv_id, rows in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in sorted(rows))
        loss_text = "".join(
            text for _, _, role, text in sorted(rows) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        expected.add((conv_id, len(rows), digests[0], len(loss_text), digests[1]))
    return expected


def test_merges_same_role_turns_and_limits_loss_spans_to_assistant(spark):
    turns = [
        (1, 2, "assistant", "b<|"),
        (1, 0, "user", "😀?"),
        (1, 1, "assistant", "a"),
    ]
    formatted = format_conversations(table(spark, turns, TURN_SCHEMA))
    (row,) = formatted.collect()
    assert (
        row.formatted
        == f"{START}user\n😀?{END}\n{START}assistant\na{SEPARATOR}b<\\|{END}\n"
    )
    assert row.n_messages == 2
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["a", "b<\\|"]
    assert "Python" not in get_physical_plan(
        formatted
    ) and "Arrow" not in get_physical_plan(formatted)


@pytest.mark.parametrize("max_turns", [1024, 7])
def test_round_trips_adversarial_and_edge_case_turns(spark, max_turns):
    rng = random.Random(0)
    fragments = [
        START,
        END,
        SEPARATOR,
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "$1",
        "assistant",
        "é😀",
    ]
    roles = ["user", "assistant", "assistant", None, f"tool +%\n{END}"]
    turns = [
        (
            rng.choice([None, 0, 0, 0, *range(30)]),
            rng.choice([None, *range(8)]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(7))) or None,
        )
        for _ in range(300)
    ]
    turns += [(0, 0, "assistant", "again")] * 100 + [
        (40, 0, "assistant", "long " * 100_000)
    ]
    input_df = with_clashing_columns(table(spark, turns, TURN_SCHEMA))
    report = audit_chat_format(input_df, max_turns).collect()
    assert sorted((row[:5] for row in report), key=str) == sorted(
        expected_digests(turns), key=str
    )


def test_splits_long_conversation_by_max_turns(spark):
    turns = [(1, n, ("user", "assistant")[n % 2], str(n)) for n in range(25)]
    parts = sorted(
        format_conversations(table(spark, turns, TURN_SCHEMA), max_turns=10).collect()
    )
    assert [(row.part, row.n_parts, row.n_messages) for row in parts] == [
        (0, 3, 10),
        (1, 3, 10),
        (2, 3, 5),
    ]
    (unsplit,) = format_conversations(table(spark, turns, TURN_SCHEMA)).collect()
    assert "".join(row.formatted for row in parts) == unsplit.formatted


@pytest.mark.parametrize("max_turns", [1, 3])
def test_merges_same_role_turns_across_part_boundaries(spark, max_turns):
    roles = ["user", *["assistant"] * 7, None, None, "user", "user", "assistant"]
    turns = table(
        spark, [(1, n, role, f"{n}<|") for n, role in enumerate(roles)], TURN_SCHEMA
    )
    parts = sorted(format_conversations(turns, max_turns=max_turns).collect())
    (unsplit,) = format_conversations(turns).collect()
    assert "".join(row.formatted for row in parts) == unsplit.formatted
    assert sum(row.n_messages for row in parts) == unsplit.n_messages == 5
    assert (
        audit_chat_format(turns, max_turns).collect()
        == audit_chat_format(turns).collect()
    )


def test_report_matches_expected_digests_on_sample_data(spark, sample_dir):
    turns = sample_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    assert {
        row[:5] for row in chat_sequences(spark, sample_dir).collect()
    } == expected_digests(turns)
