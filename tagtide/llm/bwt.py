"""Build and merge multi-string Burrows-Wheeler transforms (BWTs) within a single task.

A BWT has one row per suffix, in sorted order, holding the symbol that precedes the suffix. Symbols
are byte values plus one, which cannot overflow for UTF-8, and 0 is the string terminator. Ties
between equal suffixes are broken by string order, so row ``i`` is the end of string ``i``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def transform(strings: Sequence[bytes]) -> bytes:
    """Compute the BWT of one shard of ``strings``, which must not contain the byte 255."""
    symbols = np.frombuffer(b"\xff".join([*strings, b""]), np.uint8) + np.uint8(1)
    is_terminator = symbols == 0
    rank = np.where(
        is_terminator, np.cumsum(is_terminator), symbols.astype(np.int64) + len(strings)
    )
    size, depth = len(symbols), 1
    max_length = max(map(len, strings)) + 1
    while True:
        # Prefix doubling, generalized to pack as many ranks as fit into one integer sort key.
        rank_bits = int(rank.max()).bit_length()
        sort_key = rank.copy()
        for step in range(1, 63 // rank_bits):
            sort_key <<= rank_bits
            sort_key[: max(size - step * depth, 0)] |= rank[step * depth :]
        depth *= 63 // rank_bits
        suffix_array = np.argsort(sort_key)
        rank[suffix_array] = np.cumsum(_run_start_mask(sort_key[suffix_array]))
        if depth >= max_length or rank[suffix_array[-1]] == size:
            return symbols[suffix_array - 1].tobytes()


@dataclass(frozen=True)
class MergedBWT:
    """All suffixes of the merged shards, sorted by their prefixes up to the merge depth.

    ``symbols`` is the merged BWT. ``common`` is the longest common prefix (LCP) length between each
    suffix and the previous one, capped at the depth. ``string`` and ``offset`` give the start of
    each suffix, with strings indexed globally across shards.
    """

    symbols: np.ndarray
    common: np.ndarray
    string: np.ndarray
    offset: np.ndarray


def merge(transforms: Sequence[bytes], depth: int) -> MergedBWT:
    """Merge per-shard BWTs by refining their interleave (Holt and McMillan, 2014).

    After pass ``h``, rows from all shards are interleaved in blocks with a common prefix of ``h``
    symbols. The next pass scans the rows in that order and buckets them by BWT symbol, which sorts
    the left-extended suffixes by ``h + 1`` symbols. The pass in which adjacent rows are separated
    gives their LCP length (Egidi and Manzini, 2017). Only a block that has just split can split
    another, so all others are skipped. This needs neither suffix comparisons nor the original text.
    """
    shards = [np.frombuffer(shard, np.uint8) for shard in transforms]
    symbols = np.concatenate(shards)
    lf_mapping, first_symbols = _build_lf_mapping(shards)
    lcp = np.full(len(symbols), depth, np.int32)
    block_start = np.zeros(len(symbols), np.int32)

    rows = np.argsort(first_symbols, kind="stable").astype(np.int32)
    string_ends = rows[: np.count_nonzero(symbols == 0)]
    is_old_boundary = np.arange(len(rows)) == 0
    is_new_boundary = _run_start_mask(first_symbols[rows])
    is_new_boundary[: len(string_ends)] = True
    for prefix_length in range(depth):
        # ``rows`` holds whole blocks, starting at ``is_old_boundary`` and split at ``is_new_boundary``.
        old_offsets = np.flatnonzero(is_old_boundary)
        new_offsets = np.flatnonzero(is_new_boundary)
        old_block_ids = np.cumsum(is_old_boundary, dtype=np.int32) - 1
        new_block_ids = np.cumsum(is_new_boundary, dtype=np.int32) - 1
        global_starts = (block_start[rows[old_offsets]] - old_offsets)[
            old_block_ids[new_offsets]
        ] + new_offsets
        is_split_point = ~is_old_boundary[new_offsets]
        lcp[global_starts[is_split_point]] = prefix_length
        block_start[rows] = global_starts[new_block_ids]

        has_split = np.zeros(len(old_offsets), bool)
        has_split[old_block_ids[new_offsets[is_split_point]]] = True
        prev_symbols = symbols[rows]
        active = np.flatnonzero(has_split[old_block_ids] & (prev_symbols != 0))
        if not len(active):
            break
        active = active[np.argsort(prev_symbols[active], kind="stable")]
        is_old_boundary = _run_start_mask(prev_symbols[active]) | _run_start_mask(
            old_block_ids[active]
        )
        is_new_boundary = is_old_boundary | _run_start_mask(new_block_ids[active])
        rows = lf_mapping[rows[active]]
    lcp[0] = 0

    interleave = (
        np.sort(block_start.astype(np.int64) << 32 | np.arange(len(symbols)))
        & 0xFFFFFFFF
    )
    string_ids, offsets = _locate_suffixes(symbols, lf_mapping, string_ends)
    return MergedBWT(
        symbols[interleave], lcp, string_ids[interleave], offsets[interleave]
    )


def _build_lf_mapping(shards: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the last-to-first (LF) mapping and the first symbol for every row of every shard."""
    lf_mappings = []
    first_symbols = []
    shard_offset = 0
    for shard in shards:
        sort_order = np.argsort(shard, kind="stable")
        shard_mapping = np.empty(len(shard), np.int32)
        shard_mapping[sort_order] = np.arange(shard_offset, shard_offset + len(shard))
        lf_mappings.append(shard_mapping)
        first_symbols.append(shard[sort_order])
        shard_offset += len(shard)
    return np.concatenate(lf_mappings), np.concatenate(first_symbols)


def _locate_suffixes(
    symbols: np.ndarray, lf_mapping: np.ndarray, string_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find each row's string index and offset by following the LF mapping from each string's end."""
    string_ids = np.empty(len(symbols), np.int32)
    suffix_lengths = np.empty(len(symbols), np.int32)
    string_lengths = np.empty(len(string_ends), np.int32)
    rows = string_ends
    active_ids = np.arange(len(string_ends))
    steps = 0
    while len(rows):
        string_ids[rows], suffix_lengths[rows], string_lengths[active_ids] = (
            active_ids,
            steps,
            steps,
        )
        is_active = symbols[rows] != 0
        rows = lf_mapping[rows[is_active]]
        active_ids = active_ids[is_active]
        steps = steps + 1
    return string_ids, string_lengths[string_ids] - suffix_lengths


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    return np.concatenate(([True], values[1:] != values[:-1]))
