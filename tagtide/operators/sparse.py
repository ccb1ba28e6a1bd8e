"""Multiply dense vectors by a skewed sparse matrix, where a few hot keys account for most cells.

A vector is far larger than a cell, so joining the two and summing by key shuffles many times the
size of the matrix. Instead, cells are grouped once into a *line* (an adjacency list) for each row
and each column. A bounded number of the longest lines are *hubs*: their vectors are broadcast, and
contributions to them are pre-aggregated in each task. Only cells between two non-hubs emit their
own vectors, and those are bucketed the same way as the lines, so a product needs no shuffle. No
cells are dropped: the choice of hubs affects performance but not the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.operators.balance import broadcast_if_small
from tagtide.runtime.scratch import (
    materialize_bucketed,
    materialize_with_metrics,
    release,
)

# Caps the row and column hub vectors at a combined half megabyte per vector dimension.
MAX_HUBS = 32_768

# Lines with fewer cells emit too little data to be worth broadcasting.
MIN_HUB_CELLS = 32

# Use one bucket per core as long as the cells per bucket stay within these bounds.
_MIN_BUCKET_CELLS = 150_000
_MAX_BUCKET_CELLS = 4_000_000

# Number of cells a task converts to output vectors at a time.
_CELLS_PER_BATCH = 50_000


@dataclass(frozen=True)
class MatrixAxis:
    """The rows or the columns of a sparse matrix, with the number of ``hubs`` among them.

    ``table`` has each line's ``key``, its ``hub`` index (-1 for non-hubs), and its cells split into
    ``to_hubs`` and ``to_others``. Cells between a hub and a non-hub are stored only on the non-hub
    side, so row size stays bounded even for hot keys.
    """

    table: DataFrame
    hubs: int
    buckets: int


def materialize_matrix_axes(
    cells: DataFrame, row_key: str, col_key: str
) -> tuple[MatrixAxis, MatrixAxis]:
    """Build the row and column axes from ``cells`` of ``row_key``, ``col_key`` and ``weight``."""
    num_cells = cells.count()
    cores = cells.sparkSession.sparkContext.defaultParallelism
    buckets = max(
        min(cores, num_cells // _MIN_BUCKET_CELLS), num_cells // _MAX_BUCKET_CELLS + 1
    )
    hub_lookups, hub_counts = [], {}
    for key in (row_key, col_key):
        order_by = [F.desc("count"), key]
        hot_keys = cells.groupBy(key).count().filter(F.col("count") >= MIN_HUB_CELLS)
        hub_index = F.row_number().over(Window.orderBy(*order_by)) - 1
        lookup, metrics = materialize_with_metrics(
            hot_keys.orderBy(*order_by)
            .limit(MAX_HUBS)
            .select(key, hub_index.alias(f"{key}_hub")),
            hubs=F.count("*"),
            size=F.sum(F.octet_length(key)),
        )
        hub_lookups.append((key, lookup, metrics["size"]))
        hub_counts[key] = metrics["hubs"]
    for key, lookup, size in hub_lookups:
        cells = cells.join(broadcast_if_small(lookup, size), key, "left").fillna(
            -1, f"{key}_hub"
        )

    def build_axis(key: str, other_key: str) -> MatrixAxis:
        hub = F.col(f"{key}_hub")
        other_hub = F.col(f"{other_key}_hub")
        to_hub = F.when(other_hub >= 0, F.struct(other_hub, "weight"))
        to_other = F.when((hub < 0) & (other_hub < 0), F.struct(other_key, "weight"))
        table = cells.groupBy(F.col(key).alias("key"), hub.alias("hub")).agg(
            F.collect_list(to_hub).alias("to_hubs"),
            F.collect_list(to_other).alias("to_others"),
        )
        return MatrixAxis(
            materialize_bucketed(table, "key", buckets), hub_counts[key], buckets
        )

    matrix_axes = build_axis(row_key, col_key), build_axis(col_key, row_key)
    release(*(lookup for _, lookup, _ in hub_lookups))
    return matrix_axes


@dataclass(frozen=True)
class Vectors:
    """A dense vector for each of ``lines``, stored as partial sums that tasks combine on demand.

    A line's vector is the sum of its ``axes`` columns in ``parts``, its weighted sum of ``sources``
    (the hub vectors of the opposite axis, ``crossing``) and, for a hub, its row of ``hub_parts``,
    all multiplied by ``rotation``. ``stored`` holds the scratch tables to release once the vectors
    are no longer needed.
    """

    lines: MatrixAxis
    crossing: MatrixAxis
    axes: Sequence[str]
    parts: DataFrame
    sources: np.ndarray
    hub_parts: np.ndarray
    rotation: np.ndarray
    stored: tuple[DataFrame, ...] = ()

    @classmethod
    def of(
        cls,
        lines: MatrixAxis,
        crossing: MatrixAxis,
        axes: Sequence[str],
        values: DataFrame,
    ) -> "Vectors":
        """Create vectors from ``values``: rows of ``lines.table`` with the ``axes`` columns added.

        Missing lines are treated as zero vectors.
        """
        zeros = (np.zeros((side.hubs, len(axes))) for side in (crossing, lines))
        return cls(lines, crossing, axes, values, *zeros, np.eye(len(axes)))

    def rotated(self, rotation: np.ndarray) -> "Vectors":
        """Return the vectors right-multiplied by the square matrix ``rotation``."""
        return replace(self, rotation=self.rotation @ rotation)

    def to_frame(self, key: str) -> DataFrame:
        """Return one row per line, with its ``key`` and a column for each vector dimension."""
        assemble_vectors = self._adder()
        columns = ["key", *self.axes]

        def expand_batches(batches):
            for batch in batches:
                yield pa.record_batch(
                    [batch["key"], *assemble_vectors(batch).T], columns
                )

        schema = self.parts.select(*columns).schema
        return self.parts.mapInArrow(expand_batches, schema).withColumnRenamed(
            "key", key
        )

    def multiplied(self) -> tuple["Vectors", np.ndarray]:
        """Multiply the vectors by the sparse matrix.

        Returns the weighted sum for each ``crossing`` line, and the input vectors' Gram matrix.
        """
        assemble_vectors = self._adder()
        axes = self.axes
        num_dims = len(self.axes)
        # Slot layout: the Gram matrix, this axis's hub vectors, then partial sums for crossing hubs.
        offsets = [num_dims, num_dims + self.lines.hubs]
        shape = (offsets[1] + self.crossing.hubs, num_dims)
        columns = ["key", "slot", *axes]

        def emit_partials(batches):
            totals = np.zeros(shape)
            gram, hub_vectors, hub_sums = np.split(totals, offsets)
            for batch in batches:
                vectors = assemble_vectors(batch)
                hub = batch["hub"].to_numpy()
                gram += vectors.T @ vectors
                hub_vectors[hub[hub >= 0]] = vectors[hub >= 0]
                src, dst, weight = _flatten_cells(batch["to_hubs"].filter(hub < 0))
                hub_sums += _sum_weighted_vectors(
                    vectors[hub < 0], src, weight, dst.to_numpy(), len(hub_sums)
                )
                cells = _flatten_cells(batch["to_others"])
                for start in range(0, len(cells[0]), _CELLS_PER_BATCH):
                    src, dst, weight = (
                        array[start : start + _CELLS_PER_BATCH] for array in cells
                    )
                    encoded = dst.dictionary_encode()
                    keys = encoded.dictionary
                    sums = _sum_weighted_vectors(
                        vectors, src, weight, encoded.indices.to_numpy(), len(keys)
                    )
                    yield pa.record_batch(
                        [keys, pa.nulls(len(keys), pa.int64()), *sums.T], columns
                    )
            if len(slots := np.flatnonzero(totals.any(axis=1))):
                keys = pa.array(slots).cast(batch["key"].type)
                yield pa.record_batch([keys, slots, *totals[slots].T], columns)

        schema = ", ".join(
            ["key string", "slot bigint", *(f"{axis} double" for axis in axes)]
        )
        partials = materialize_bucketed(
            self.parts.mapInArrow(emit_partials, schema), "key", self.lines.buckets
        )
        aggs = [F.expr(f"sum({axis}) AS {axis}") for axis in axes]
        slot_sums = (
            partials.filter("slot IS NOT NULL")
            .groupBy("key", "slot")
            .agg(*aggs)
            .toArrow()
        )
        global_totals = np.zeros(shape)
        global_totals[slot_sums["slot"].to_numpy()] = to_dense_matrix(slot_sums, axes)
        gram, sources, hub_parts = np.split(global_totals, offsets)

        non_hub_sums = partials.filter("slot IS NULL").groupBy("key").agg(*aggs)
        parts = self.crossing.table.join(non_hub_sums.hint("merge"), "key", "left")
        product = Vectors(
            self.crossing,
            self.lines,
            axes,
            parts,
            sources,
            hub_parts,
            np.eye(num_dims),
            (partials,),
        )
        return product, gram

    def _adder(self) -> Callable[[pa.RecordBatch], np.ndarray]:
        axes, rotation = self.axes, self.rotation
        broadcast = self.parts.sparkSession.sparkContext.broadcast(
            (self.sources, self.hub_parts)
        )

        def assemble_vectors(batch: pa.RecordBatch) -> np.ndarray:
            sources, hub_parts = broadcast.value
            row_idx, src_hub, weight = _flatten_cells(batch["to_hubs"])
            vectors = _sum_weighted_vectors(
                sources, src_hub.to_numpy(), weight, row_idx, len(batch)
            )
            hub = batch["hub"].to_numpy()
            vectors[hub >= 0] += hub_parts[hub[hub >= 0]]
            return (vectors + to_dense_matrix(batch, axes)) @ rotation

        return assemble_vectors


def to_dense_matrix(
    rows: pa.RecordBatch | pa.Table, columns: Sequence[str]
) -> np.ndarray:
    """Convert ``columns`` to a NumPy matrix, replacing nulls with 0."""
    return np.column_stack(
        [rows[column].fill_null(0.0).to_numpy() for column in columns]
    )


def _flatten_cells(cell_lists: pa.ListArray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return arrays of each cell's batch row index, opposite-axis key or hub index, and weight."""
    other_key, weight = cell_lists.flatten().flatten()
    return cell_lists.value_parent_indices().to_numpy(), other_key, weight.to_numpy()


def _sum_weighted_vectors(
    vectors: np.ndarray,
    source: np.ndarray,
    weight: np.ndarray,
    target: np.ndarray,
    num_targets: int,
) -> np.ndarray:
    """Sum ``weight * vectors[source]`` by ``target``.

    Processes one dimension at a time to avoid allocating a vector per cell.
    """
    source = source.astype(np.intp)
    target = target.astype(np.intp)
    sums = np.empty((vectors.shape[1], num_targets))
    for dim, values in enumerate(np.ascontiguousarray(vectors.T)):
        sums[dim] = np.bincount(target, weight * values[source], num_targets)
    return sums.T
