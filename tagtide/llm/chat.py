"""Format conversations for training and parse them back, using only Spark expressions.

A message consists of ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline.
Consecutive turns with the same role are merged into one message, separated by ``<|im_sep|>``. Text
is escaped to prevent special token injection: any sequence of ``<``, zero or more backslashes and
``|`` gets one extra backslash. Roles are URL-encoded, which leaves standard role names unchanged.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.operators.balance import broadcast_if_small
from tagtide.operators.ranking import with_running_totals
from tagtide.runtime.scratch import materialize_with_metrics

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>"

# Per-row overhead in a broadcast table, excluding the id.
_ROW_BYTES = 64

_NEIGHBOUR_ROLE_COLUMNS = ("role_before", "role_after")


def format_conversations(
    turns_df: DataFrame, trained_role: str = "assistant", max_turns: int = 1024
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training sequences.

    The output has ``conv_id``, ``part``, ``n_parts``, ``n_messages``, ``formatted`` and
    ``loss_spans``. Loss spans give the ``start`` and exclusive ``end``, in code points, of each
    text from ``trained_role``. To bound row size, conversations with more than ``max_turns`` turns
    are split into parts, numbered from 0. No turns are dropped.

    Concatenating the parts in order reproduces the unsplit sequence. A part that continues a
    message from the previous part starts with the separator and stores that message's role in
    ``continued_role`` (otherwise null). ``n_messages`` counts the messages that start in the part.

    Turns are ordered by ``turn`` (nulls last), then role, then text. Duplicate rows are kept. A
    null text or role is treated as an empty string. Rows with a null ``conv_id`` form a single
    conversation, and empty input produces empty output. Other columns are ignored.
    """
    if max_turns < 1:
        raise ValueError("A part needs room for a turn")
    entry = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    entries_df = turns_df.select(
        F.struct("conv_id").alias("conversation"), entry.alias("entry")
    )
    long_keys_df, metrics = materialize_with_metrics(
        entries_df.groupBy("conversation")
        .count()
        .filter(F.col("count") > max_turns)
        .drop("count"),
        bytes=F.sum(F.octet_length(F.col("conversation").cast("string")) + _ROW_BYTES),
    )
    single_part_columns = {
        "part": F.lit(0).cast("long"),
        "n_parts": F.lit(1).cast("long"),
    }
    single_part_columns |= dict.fromkeys(
        _NEIGHBOUR_ROLE_COLUMNS, F.lit(None).cast("string")
    )
    if not metrics["bytes"]:
        return _format_parts(entries_df.withColumns(single_part_columns), trained_role)

    long_keys_df = broadcast_if_small(long_keys_df, metrics["bytes"])
    short_df = entries_df.join(long_keys_df, "conversation", "anti").withColumns(
        single_part_columns
    )
    # Duplicate turns are interchangeable; the partition id is only a salt to spread them over tasks.
    long_df = entries_df.withColumn("origin", F.spark_partition_id()).join(
        long_keys_df, "conversation", "semi"
    )
    numbered_df = with_running_totals(
        long_df, ["entry", "origin"], ["conversation"], place=F.lit(1)
    )
    split_df = numbered_df.withColumns(
        {
            "part": F.ceil(F.col("place") / max_turns) - 1,
            "n_parts": F.ceil(F.col("place_total") / max_turns),
        }
    )
    split_df = _add_neighbour_roles(split_df, max_turns)
    return _format_parts(short_df, trained_role).unionByName(
        _format_parts(split_df, trained_role)
    )


def parse_turns(formatted: Column, continued_role: Column | None = None) -> Column:
    """Parse a formatted sequence into the original ``role`` and ``text`` of each turn.

    Parsing fails if a part starts mid-message and ``continued_role`` is not provided.
    """

    def parse_message(message: Column) -> Column:
        role = F.url_decode(F.substring_index(message, "\n", 1))
        body = F.substr(message, F.instr(message, "\n") + 1)
        texts = F.split(F.substring_index(body, END, 1), re.escape(SEPARATOR))
        return F.transform(
            texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text"))
        )

    missing_role_error = F.raise_error(
        "A part that continues a message needs its continued_role"
    )
    header = F.coalesce(
        _build_header(F.lit(continued_role).cast("string")), missing_role_error
    )
    with_header = F.concat(header, F.substr(formatted, F.lit(len(SEPARATOR) + 1)))
    normalized = F.when(formatted.startswith(SEPARATOR), with_header).otherwise(
        formatted
    )
    messages = F.filter(
        F.split(normalized, re.escape(START)), lambda _, index: index > 0
    )
    return F.flatten(F.transform(messages, parse_message))


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text of each loss span, concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape(
            F.substring(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return F.array_join(F.transform(loss_spans, extract_span), "")


def escape(text: Column) -> Column:
    """Escape every ``<|`` in ``text`` so that it cannot contain a special token."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def _add_neighbour_roles(split_df: DataFrame, max_turns: int) -> DataFrame:
    """Add rows with a null ``entry`` that hold each part's ``role_before`` and ``role_after``."""

    def build_row(part_offset: int, **values: Column) -> Column:
        fields = (
            values.get(name, F.lit(None)).alias(name)
            for name in ("entry", *_NEIGHBOUR_ROLE_COLUMNS)
        )
        return F.struct((F.col("part") + part_offset).alias("part"), *fields)

    role = F.col("entry.role")
    index_in_part = (F.col("place") - 1) % max_turns
    output_rows = F.array(
        build_row(0, entry=F.col("entry")),
        F.when(index_in_part == max_turns - 1, build_row(1, role_before=role)),
        F.when(index_in_part == 0, build_row(-1, role_after=role)),
    )
    exploded_df = split_df.select("conversation", "n_parts", F.inline(output_rows))
    return exploded_df.filter(F.col("part").between(0, F.col("n_parts") - 1))


def _format_parts(df: DataFrame, trained_role: str) -> DataFrame:
    grouped_df = df.groupBy("conversation", "part", "n_parts").agg(
        F.sort_array(F.collect_list("entry")).alias("turns"),
        *(F.max(name).alias(name) for name in _NEIGHBOUR_ROLE_COLUMNS),
    )
    messages_df = grouped_df.withColumn("messages", _merged(F.col("turns")))
    is_continuation = F.col("turns")[0]["role"].eqNullSafe(F.col("role_before"))

    def build_segments(message: Column, index: Column) -> Column:
        is_last = index == F.size("messages") - 1
        continues_in_next = is_last & message["role"].eqNullSafe(F.col("role_after"))
        return _build_message_segments(
            message,
            trained_role,
            opens=(index > 0) | ~is_continuation,
            closes=~continues_in_next,
        )

    return messages_df.withColumn(
        "pieces", F.flatten(F.transform("messages", build_segments))
    ).select(
        "conversation.conv_id",
        "part",
        "n_parts",
        (F.size("messages") - is_continuation.cast("int")).alias("n_messages"),
        F.array_join(F.transform("pieces", _written), "").alias("formatted"),
        _compute_loss_spans(F.col("pieces")).alias("loss_spans"),
        F.when(is_continuation, F.col("role_before")).alias("continued_role"),
    )


def _merged(turns: Column) -> Column:
    """Merge consecutive turns with the same role into messages of ``role`` and ``texts``."""

    def append_turn(messages: Column, turn: Column) -> Column:
        def build_message(texts: Column) -> Column:
            return F.array(F.struct(turn["role"].alias("role"), texts.alias("texts")))

        last_message = F.try_element_at(messages, F.lit(-1))
        new_texts = F.array(turn["text"])
        earlier_messages = F.slice(messages, 1, F.size(messages) - 1)
        with_merged_turn = F.concat(
            earlier_messages, build_message(F.concat(last_message["texts"], new_texts))
        )
        with_new_message = F.concat(messages, build_message(new_texts))
        return F.when(last_message["role"] == turn["role"], with_merged_turn).otherwise(
            with_new_message
        )

    empty_messages = F.array().cast("array<struct<role: string, texts: array<string>>>")
    return F.aggregate(turns, empty_messages, append_turn)


def _build_header(role: Column) -> Column:
    return F.concat(F.lit(START), F.url_encode(role), F.lit("\n"))


def _build_message_segments(
    message: Column, trained_role: str, opens: Column, closes: Column
) -> Column:
    """Build one segment per turn: its escaped ``text`` and ``before`` and ``after`` delimiters."""
    header = _build_header(message["role"])
    last_index = F.size(message["texts"]) - 1

    def build_segment(text: Column, index: Column) -> Column:
        return F.struct(
            F.when(opens & (index == 0), header).otherwise(SEPARATOR).alias("before"),
            escape(text).alias("text"),
            F.when(closes & (index == last_index), f"{END}\n")
            .otherwise("")
            .alias("after"),
            (message["role"] == trained_role).alias("trained"),
        )

    return F.transform(message["texts"], build_segment)


def _written(piece: Column) -> Column:
    return F.concat(piece["before"], piece["text"], piece["after"])


def _compute_loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, piece: Column) -> Column:
        start = acc["length"] + F.length(piece["before"])
        end = start + F.length(piece["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(piece["trained"], F.concat(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return F.struct(
            (end + F.length(piece["after"])).alias("length"), spans.alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_state = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
    return F.aggregate(segments, initial_state, accumulate_spans)["spans"]
