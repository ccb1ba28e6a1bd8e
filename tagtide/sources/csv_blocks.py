"""Split multi-line CSV files into records, reading each file in parallel.

Spark reads a multi-line CSV file in a single task because a block may start inside a quoted field.
Here, every block except the last is first scanned for both possible start states (unquoted and
quoted) to compute its end state and record count. A pass over these summaries resolves the actual
start states. Each block then reads the records that start within it, using the same parsing rules
regardless of file size.
"""

import math
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.csv_fields import UNCLOSED_QUOTE_PATTERN
from tagtide.functions.numbers import null_to_zero, total
from tagtide.runtime.task_files import TaskFileSystem

BLOCK_BYTES = 16 * 1024**2

_TASK_BYTES = 128 * 1024**2
_BATCH_BYTES = 4 * 1024**2
_COMPRESSED = r"\.(gz|bz2|zst)\z"
_BLANK_LINES = (b"\n", b"\r\n", b"\r", b"")
_BYTE_ORDER_MARK = "\ufeff".encode()
_OPEN_LINE = re.compile(UNCLOSED_QUOTE_PATTERN.encode())


def read_raw_records(files_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Read raw CSV records from the files listed by ``file`` and ``size_bytes`` in ``files_df``.

    Returns ``file``, ``record_no``, ``record`` and ``unclosed``. The header is record 0, and blank
    lines between records are skipped. ``unclosed`` flags a final record with an unterminated quoted
    field. A compressed file is read as a single block.
    """
    size, start = F.col("size_bytes"), F.col("start")
    total_bytes, max_file_bytes = files_df.agg(
        total(size), null_to_zero(F.max(size))
    ).first()
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(total_bytes / _TASK_BYTES))
    is_compressed = F.col("file").rlike(_COMPRESSED)
    step = F.when(is_compressed, size).otherwise(block_bytes)
    blocks = (
        files_df.filter(size > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(0), size - 1, step)))
        .select(
            "file",
            is_compressed.alias("compressed"),
            start,
            F.when(start + step < size, start + step).alias("end"),
            F.lit(False).alias("quoted"),
            F.lit(0).cast("long").alias("record_no"),
        )
    )
    if max_file_bytes > block_bytes:
        blocks = _with_block_start_state(blocks.repartition(num_partitions))
    schema = "file string, record_no bigint, record binary, unclosed boolean"
    records = blocks.repartition(num_partitions).mapInArrow(_read_blocks, schema)
    return records.withColumn("record", F.col("record").cast("string"))


def _with_block_start_state(blocks: DataFrame) -> DataFrame:
    """Resolve each block's initial ``quoted`` state and the ``record_no`` of its first record."""
    summaries = blocks.mapInArrow(
        _summarise_blocks,
        f"{blocks.schema.toDDL()}, ends array<int>, records array<bigint>",
    )
    window = Window.partitionBy("file").orderBy("start")
    # A block either preserves its initial quote state, inverts it, or resets it to a fixed value.
    end_if_unquoted = F.col("ends")[0]
    end_if_quoted = F.col("ends")[1]
    flips = F.col("flips")
    last_reset = F.last(
        F.when(end_if_unquoted == end_if_quoted, end_if_unquoted - flips),
        ignorenulls=True,
    )
    record_count = F.get("records", F.col("quoted").cast("int"))
    return (
        summaries.withColumn(
            "flips", F.count_if(end_if_unquoted > end_if_quoted).over(window)
        )
        .withColumn(
            "ends_quoted", F.pmod(null_to_zero(last_reset.over(window)) + flips, 2) == 1
        )
        .withColumn("quoted", F.lag("ends_quoted", default=False).over(window))
        .withColumn("record_no", F.sum(record_count).over(window) - record_count)
        .select(*blocks.columns)
    )


def _summarise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    store = TaskFileSystem()

    def summarise_block(block: dict) -> tuple[list[int], list[int]]:
        # Track the quote state and record count for an unquoted (0) and a quoted (1) start.
        state_0, state_1, counts = False, True, [0, 0]
        if block["end"] is not None:
            with _open_block_file(store, block) as stream:
                for line in _iter_block_lines(stream, block):
                    if line not in _BLANK_LINES:
                        counts = [counts[0] + (not state_0), counts[1] + (not state_1)]
                    converged, state_0 = state_0 == state_1, _ends_quoted(line, state_0)
                    state_1 = state_0 if converged else _ends_quoted(line, state_1)
        return [int(state_0), int(state_1)], counts

    for batch in batches:
        end_states, record_counts = zip(*map(summarise_block, batch.to_pylist()))
        batch = batch.append_column("ends", pa.array(end_states, pa.list_(pa.int32())))
        yield batch.append_column("records", pa.array(record_counts))


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    store = TaskFileSystem()
    column_names = ["file", "record_no", "record", "unclosed"]
    rows, buffered_bytes = [], 0
    for block in (block for batch in batches for block in batch.to_pylist()):
        with _open_block_file(store, block) as stream:
            records = _iter_records(stream, block)
            for record_no, (record, unclosed) in enumerate(records, block["record_no"]):
                rows.append(
                    (block["file"], record_no, record.rstrip(b"\r\n"), unclosed)
                )
                buffered_bytes += len(record) + len(block["file"])
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), column_names)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), column_names)


def _iter_records(stream: BinaryIO, block: dict) -> Iterator[tuple[bytes, bool]]:
    """Yield each record that starts in ``block``, with a flag for an unclosed quote."""
    in_quotes, lines = block["quoted"], []
    for line in _iter_block_lines(stream, block):
        if lines or not in_quotes and line not in _BLANK_LINES:
            lines.append(line)
        in_quotes = _ends_quoted(line, in_quotes)
        if lines and not in_quotes:
            yield b"".join(lines), False
            lines = []
    if lines:
        while in_quotes and (line := stream.readline()):
            lines.append(line)
            in_quotes = _ends_quoted(line, in_quotes)
        yield b"".join(lines), in_quotes


def _open_block_file(store: TaskFileSystem, block: dict) -> BinaryIO:
    return store.open(block["file"], block["compressed"])


def _iter_block_lines(stream: BinaryIO, block: dict) -> Iterator[bytes]:
    """Yield each line that starts in ``block``, reading past the block's end to complete it."""
    position = block["start"]
    end = block["end"] or math.inf
    if position:
        stream.seek(position - 1)
        position += len(stream.readline()) - 1
    while position < end and (line := stream.readline()):
        yield line if position else line.removeprefix(_BYTE_ORDER_MARK)
        position += len(line)


def _ends_quoted(line: bytes, starts_quoted: bool) -> bool:
    if b'"' not in line:
        return starts_quoted
    return _OPEN_LINE.fullmatch(b'"' + line if starts_quoted else line) is not None
