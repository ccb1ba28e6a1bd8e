"""Deterministic shuffling into shards, using a Feistel permutation of global row numbers.

A Feistel network permutes the integers below a power of four. Reapplying it until the result is
below the row count ("cycle walking"; Black and Rogaway, 2002) restricts the permutation to valid
row numbers. Rows can therefore be mapped to shuffled positions and back without a lookup table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.llm.columns import temp_column_name, join_lookup
from tagtide.llm.hashing import generate_random_uint64, mix64
from tagtide.operators.balance import broadcast_if_small
from tagtide.runtime.scratch import materialize_with_metrics

# monotonically_increasing_id() stores the row offset in these low bits and the partition id above.
_ROW_OFFSET_BITS = 33


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of ``range(size)`` determined by ``seed``."""

    size: int
    seed: int = 0
    rounds: int = 8

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map ``indices`` to their permuted positions."""
        return self._walk(indices, generate_random_uint64(self.seed, self.rounds))

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map permuted ``positions`` back to their original indices."""
        return self._walk(
            positions, generate_random_uint64(self.seed, self.rounds)[::-1]
        )

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only numbers from 0 to {self.size - 1} can be permuted")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = np.uint64(2**half_bits - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right ^ key) & mask)
            # The final swap lets the same network compute the inverse with the keys reversed.
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, order_by: Sequence[Column | str], shards: int, seed: int = 0
) -> DataFrame:
    """Add ``row_number`` (zero-based, by ``order_by`` with nulls first), ``shard`` and ``slot``.

    Shard sizes differ by at most one row, and slots within a shard are contiguous from 0. The row
    number at a slot is ``FeistelPermutation(num_rows, seed).backward(slot * shards + shard)``.

    The result does not depend on input partitioning. Every row gets a unique slot; rows that tie
    on ``order_by``, such as duplicates, may be assigned in any order. Text content is not
    inspected, and empty input produces empty output.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    numbered, num_rows = with_row_numbers(df, order_by)
    permutation = FeistelPermutation(num_rows, seed)

    @F.arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    position = permute("row_number")
    slot = F.call_function("div", position, F.lit(shards))
    return numbered.withColumns(
        {"shard": (position % shards).cast("int"), "slot": slot}
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Add a global zero-based ``row_number`` with one shuffle, and also return the row count.

    Range partitions on ``order_by`` are sorted and numbered in parallel; only the cumulative sum
    of their sizes is sequential. Ties are split by source partition, so a hot key spans several
    ranges.
    """
    source_partition_col = temp_column_name()
    row_id_col = temp_column_name()
    partition_id = F.shiftright(row_id_col, _ROW_OFFSET_BITS)
    partitioned, metrics = materialize_with_metrics(
        df.withColumn(source_partition_col, F.spark_partition_id())
        .repartitionByRange(*order_by, source_partition_col)
        .sortWithinPartitions(*order_by)
        .withColumn(row_id_col, F.monotonically_increasing_id())
        .drop(source_partition_col),
        count=F.count("*"),
        offset_bytes=16 * (F.max(partition_id) + 1),
    )
    partition_sizes = partitioned.groupBy(partition_id.alias("range_no")).count()
    start_offset = F.sum("count").over(Window.orderBy("range_no")) - F.col("count")
    offsets = partition_sizes.select("range_no", start_offset.alias("row_number"))
    with_offsets = join_lookup(
        partitioned, partition_id, broadcast_if_small(offsets, metrics["offset_bytes"])
    )
    row_number = F.col("row_number") + F.col(row_id_col) % 2**_ROW_OFFSET_BITS
    return (
        with_offsets.withColumn("row_number", row_number).drop(row_id_col),
        metrics["count"],
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files by name gives slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
