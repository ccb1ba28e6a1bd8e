"""Task-local exact Jaccard matching between two bounded blocks of shingle sets."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ITEM_BATCH_SIZE = 2048


def find_spanning_edges(
    left: pa.Table, right: pa.Table, threshold: Fraction
) -> pa.Table:
    """Return a spanning forest of ``src``/``dst`` edges between groups that have similar sets.

    Both tables have one row per member, with its ``group`` and distinct ``shingles``.
    """
    overlaps = _compute_intersection_sizes(left["shingles"], right["shingles"])
    size_sums = np.add.outer(
        *(pc.list_value_length(t["shingles"]).to_numpy() for t in (left, right))
    )
    rows, columns = np.nonzero(
        overlaps * threshold.denominator >= (size_sums - overlaps) * threshold.numerator
    )
    groups, indices = np.unique(
        np.append(left["group"], right["group"]), return_inverse=True
    )
    roots = _find_component_roots(
        len(groups), indices[rows], indices[len(left) + columns]
    )
    is_non_root = groups != groups[roots]
    return pa.table({"src": groups[is_non_root], "dst": groups[roots][is_non_root]})


def _compute_intersection_sizes(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying indicator matrices of the shared items."""
    shared = pc.unique(pc.list_flatten(left))
    shared = shared.filter(pc.is_in(shared, pc.list_flatten(right)))

    def iter_indicator_matrices(sets: pa.ChunkedArray):
        rows = pc.list_parent_indices(sets).to_numpy()
        columns = pc.index_in(pc.list_flatten(sets), shared).fill_null(-1).to_numpy()
        for start in range(0, len(shared), _ITEM_BATCH_SIZE):
            matrix = np.zeros(
                (len(sets), min(len(shared) - start, _ITEM_BATCH_SIZE)), np.float32
            )
            in_batch = (columns >= start) & (columns < start + _ITEM_BATCH_SIZE)
            matrix[rows[in_batch], columns[in_batch] - start] = 1
            yield matrix

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for left_matrix, right_matrix in zip(
        iter_indicator_matrices(left), iter_indicator_matrices(right)
    ):
        overlaps += (left_matrix @ right_matrix.T).astype(np.int64)
    return overlaps


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
