"""Exact substring deduplication by merging Burrows-Wheeler transforms (BWTs).

A single corpus-wide BWT would need a shuffle in every merge pass. Instead, suffixes are bucketed
first, so that all suffixes sharing a full *window* of ``length`` bytes are co-located:

1. A window's *anchor* is its substring with the smallest hash (a minimizer; Roberts et al., 2004).
   Consecutive windows with the same anchor form a *chunk*. Equal windows have equal anchors, so
   chunks whose anchor occurs only once are never extracted.
2. Identical chunks are indexed once, as in prefix-free parsing (Boucher et al., 2019), and chunks
   with a skewed anchor are split into shorter chunks with longer anchors. This bounds bucket size.
3. Each bucket's BWT is built per shard and then merged. A suffix interval with a common prefix of
   ``length`` bytes represents one duplicated substring; all but its first occurrence are removed.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm import bwt
from tagtide.llm.columns import document_key, per_row, join_lookup, with_struct_fields
from tagtide.llm.hashing import GOLDEN_RATIO
from tagtide.runtime.scratch import materialize, materialize_with_metrics, release

# Target number of symbols per BWT merge, and the number of shards that each merge combines.
BUCKET_SYMBOLS = 2**18
SHARDS = 4

_MAX_ANCHOR_BYTES = 32
_SHRINK_FACTOR = 8
_WINDOW_BATCH_SIZE = 2**17
_CHUNK_BATCH_SIZE = 2**14


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 100, crowd: int = 4096
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes`` to rows of ``doc_id`` and ``text``.

    A byte of the UTF-8 text is removed if it is part of a ``length``-byte substring that also
    occurs earlier: in a document with a smaller id, or at a smaller offset in the same document.
    Substrings are matched on the original input and never cross documents. ``removed_spans`` holds
    the maximal removed ranges, as ``start`` and exclusive ``end``. ``kept_bytes`` holds the
    remaining bytes, which may include partial UTF-8 characters.

    A null text is treated as empty, and a text shorter than ``length`` is unchanged. Null ids sort
    first. Rows with the same id and text count as one document and get the same result; other rows
    that share an id are ordered by text hash. ``crowd`` is the skew threshold: the maximum number
    of chunks per anchor in one merge. It affects the execution plan but never the result.
    """
    if not 0 < length < 2**16 or crowd < 1:
        raise ValueError("length must be from 1 to 65535, and crowd positive")
    data = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select(document_key().alias("doc"), data.alias("data"))
    spans = _find_duplicate_spans(
        texts.filter(F.length("data") >= length), length, crowd
    )
    remove_udf = per_row(
        _remove_spans,
        "removed_spans array<struct<start: int, end: int>>, kept_bytes binary",
    )
    return with_struct_fields(
        join_lookup(docs, document_key(), spans), remove_udf(data, "removed_spans")
    )


def _find_duplicate_spans(
    texts: DataFrame, length: int, skew_threshold: int
) -> DataFrame:
    """Return ``removed_spans`` for each affected ``doc``, as packed integers. Spans may overlap."""
    anchor_length = min(_MAX_ANCHOR_BYTES, 2 ** (max(length // 2, 1).bit_length() - 1))
    max_windows = length - anchor_length + 1
    chunks = _find_shared_anchor_chunks(texts, length, anchor_length)
    span_dfs = []
    while True:
        distinct_chunks = materialize(
            chunks.groupBy("anchor", "lead", "body")
            .agg(
                F.min(F.struct("doc", "start")).alias("first"),
                F.count("*").alias("copies"),
            )
            .select("anchor", "lead", "body", "first.*", "copies")
        )
        span_dfs.append(
            materialize(_find_duplicate_chunk_spans(chunks, distinct_chunks))
        )
        release(chunks)
        is_skewed = (F.col("pieces") > skew_threshold) & F.lit(max_windows > 1)
        anchors, metrics = materialize_with_metrics(
            distinct_chunks.groupBy("anchor")
            .agg(F.count("*").alias("pieces"), F.sum(F.length("body")).alias("symbols"))
            .filter(F.col("pieces") > 1),
            crowds=F.count_if(is_skewed),
            symbols=F.sum(F.when(~is_skewed, F.col("symbols"))),
        )
        if metrics["symbols"]:
            unskewed_chunks = distinct_chunks.join(
                anchors.filter(~is_skewed), "anchor", "semi"
            )
            span_dfs.append(
                materialize(
                    _find_duplicate_window_spans(
                        unskewed_chunks, metrics["symbols"], length
                    )
                )
            )
        if metrics["crowds"]:
            max_windows = max(max_windows // _SHRINK_FACTOR, 1)
            skewed_chunks = distinct_chunks.join(
                anchors.filter(is_skewed), "anchor", "semi"
            )
            chunks = materialize(_split_chunks(skewed_chunks, length, max_windows))
        release(distinct_chunks, anchors)
        if not metrics["crowds"]:
            break

    spans = span_dfs[0]
    for span_df in span_dfs[1:]:
        spans = spans.unionByName(span_df)
    packed = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    by_doc = materialize(
        spans.groupBy("doc").agg(F.collect_set(packed).alias("removed_spans"))
    )
    release(*span_dfs)
    return by_doc


def _find_shared_anchor_chunks(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return chunks whose ``anchor`` occurs more than once. ``lead`` is its offset in ``body``."""
    chunk_udf = per_row(
        lambda data: _chunk_by_anchor(data, length, anchor_length),
        "anchors array<long>, places array<long>",
    )
    chunk_metadata = materialize(
        with_struct_fields(texts, chunk_udf("data")).drop("data")
    )
    occurrences = chunk_metadata.select(
        "doc", F.inline(F.arrays_zip("anchors", "places"))
    )
    shared_anchors = materialize(
        occurrences.groupBy("anchors").count().filter("count > 1").select("anchors")
    )
    by_doc = occurrences.join(shared_anchors, "anchors", "semi").groupBy("doc")
    locations = materialize(by_doc.agg(F.collect_set("places").alias("at")))
    release(chunk_metadata, shared_anchors)
    schema = f"{texts.select('doc').schema.toDDL()}, start int, lead int, body binary"
    chunks = materialize(
        texts.join(locations, "doc")
        .mapInArrow(lambda batches: _extract_chunks(batches, length), schema)
        .withColumn(
            "anchor", F.xxhash64(F.substring("body", F.col("lead") + 1, anchor_length))
        )
    )
    release(locations)
    return chunks


def _extract_chunks(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Extract the chunks listed in ``at``. SQL's substring would copy the full text per chunk."""
    for batch in batches:
        texts, parent_rows = (
            batch["data"].to_pylist(),
            batch["at"].value_parent_indices().to_numpy(),
        )
        locations = batch["at"].flatten().to_numpy()
        for offset in range(0, len(parent_rows), _CHUNK_BATCH_SIZE):
            rows, packed = (
                array[offset : offset + _CHUNK_BATCH_SIZE]
                for array in (parent_rows, locations)
            )
            starts = packed >> 32
            anchor_offsets = packed >> 16 & 0xFFFF
            window_counts = packed & 0xFFFF
            bounds = zip(
                rows.tolist(),
                starts.tolist(),
                (starts + window_counts + length - 1).tolist(),
            )
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(rows),
                    "start": starts.astype(np.int32),
                    "lead": anchor_offsets.astype(np.int32),
                    "body": [texts[row][start:end] for row, start, end in bounds],
                }
            )


def _chunk_by_anchor(
    data: bytes, length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's anchor hash and bit-packed (start, anchor offset, window count)."""
    anchor_hashes, locations = [], []
    for base in range(0, len(data) - length + 1, _WINDOW_BATCH_SIZE):
        batch = np.frombuffer(
            data[base : base + _WINDOW_BATCH_SIZE + length - 1], np.uint8
        )
        hashes, width = batch.astype(np.uint64), 1
        while width < anchor_length:
            left = (hashes[:-width] + np.uint64(width)) * GOLDEN_RATIO
            hashes = (left ^ (left >> 29)) + hashes[width:]
            width *= 2
        hashes *= GOLDEN_RATIO
        # Pack the position into the low bits so the sliding minimum picks the leftmost on ties.
        minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        candidates_per_window = length - anchor_length + 1
        while width < candidates_per_window:
            step = min(width, candidates_per_window - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        bounds = np.flatnonzero(
            np.concatenate(([True], minima[1:] != minima[:-1], [True]))
        )
        starts = bounds[:-1]
        anchor_positions = minima[starts].astype(np.uint32)
        anchor_hashes.append(hashes[anchor_positions].view(np.int64))
        locations.append(
            (starts + base) << 32
            | (anchor_positions - starts) << 16
            | (bounds[1:] - starts)
        )
    return np.concatenate(anchor_hashes), np.concatenate(locations)


def _split_chunks(chunks: DataFrame, length: int, max_windows: int) -> DataFrame:
    """Split chunks to at most ``max_windows`` windows each, anchored on the windows' shared bytes.

    Split points are relative to the previous anchor, so equal windows still get equal anchors.
    """
    num_windows = F.length("body") - (length - 1)
    min_anchor_offset = F.col("lead") - num_windows + 1
    anchor_offsets = F.sequence(
        F.col("lead") % max_windows,
        num_windows - 1 + min_anchor_offset % max_windows,
        F.lit(max_windows),
    )
    first_window = F.greatest(F.col("core") - (max_windows - 1), F.lit(0))
    last_window = F.least("core", num_windows - 1)
    return chunks.withColumn("core", F.explode(anchor_offsets)).select(
        "doc",
        (F.col("start") + first_window).alias("start"),
        (F.col("core") - first_window).alias("lead"),
        F.substring(
            "body", first_window + 1, last_window - first_window + length
        ).alias("body"),
        F.xxhash64(
            F.substring("body", F.col("core") + 1, length - max_windows + 1)
        ).alias("anchor"),
    )


def _find_duplicate_chunk_spans(
    chunks: DataFrame, distinct_chunks: DataFrame
) -> DataFrame:
    """Return the spans of chunks that duplicate an earlier chunk, matched on a 128-bit hash key."""
    origin = F.struct("doc", "start")
    join_keys = ["anchor", F.xxhash64("lead", "body").alias("digest")]
    first_seen = distinct_chunks.filter(F.col("copies") > 1).select(
        *join_keys, origin.alias("first")
    )
    spans = chunks.select(
        *join_keys, "doc", "start", (F.col("start") + F.length("body")).alias("end")
    )
    duplicates = spans.join(first_seen, ["anchor", "digest"]).filter(
        origin > F.col("first")
    )
    return duplicates.select("doc", "start", "end")


def _find_duplicate_window_spans(
    chunks: DataFrame, num_symbols: int, length: int
) -> DataFrame:
    """Return the spans of windows that duplicate an earlier window in any of ``chunks``."""
    origin = F.struct("doc.doc_id", "doc.text_hash", "start").alias("origin")
    sharded = chunks.select(
        F.pmod("anchor", F.lit(math.ceil(num_symbols / BUCKET_SYMBOLS))).alias(
            "bucket"
        ),
        F.pmod(F.xxhash64("doc"), F.lit(SHARDS)).alias("shard"),
        origin,
        "body",
    )
    origin_type = sharded.schema["origin"].dataType.simpleString()

    def build_shard_bwt(shard: pa.Table) -> pa.Table:
        origins = pa.ListArray.from_arrays(
            [0, len(shard)], shard["origin"].combine_chunks()
        )
        symbols = bwt.transform(shard["body"].to_pylist())
        return pa.table(
            {"bucket": shard["bucket"][:1], "origins": origins, "bwt": [symbols]}
        )

    def find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
        origins = pc.list_flatten(bucket["origins"]).combine_chunks()
        return _find_duplicate_suffix_runs(
            bwt.merge(bucket["bwt"].to_pylist(), length), origins, length
        )

    return (
        sharded.groupBy("bucket", "shard")
        .applyInArrow(
            build_shard_bwt, f"bucket long, origins array<{origin_type}>, bwt binary"
        )
        .groupBy("bucket")
        .applyInArrow(
            find_bucket_duplicates, f"origin {origin_type}, start int, end int"
        )
        .select(
            F.struct("origin.doc_id", "origin.text_hash").alias("doc"), "start", "end"
        )
    )


def _find_duplicate_suffix_runs(
    merged: bwt.MergedBWT, origins: pa.StructArray, length: int
) -> pa.Table:
    """Return merged spans of all but the first occurrence of each ``length``-symbol substring."""
    doc_ids, text_hashes, chunk_starts = origins.flatten()
    doc_order = _dense_ranks(doc_ids) * (len(origins) + 1) + _dense_ranks(text_hashes)
    chunk_starts = chunk_starts.to_numpy()
    chunk_positions = _dense_ranks(pa.array(doc_order)) << 32 | chunk_starts

    positions = chunk_positions[merged.string] + merged.offset
    is_interval_start = merged.common < length
    first_positions = np.minimum.reduceat(positions, np.flatnonzero(is_interval_start))
    is_duplicate = positions > first_positions[np.cumsum(is_interval_start) - 1]

    windows = np.sort(
        merged.string[is_duplicate].astype(np.int64) << 32 | merged.offset[is_duplicate]
    )
    starts, ends = _merge_spans(windows, windows + length)
    chunk_ids = starts >> 32
    starts, ends = (
        chunk_starts[chunk_ids] + packed.astype(np.int32) for packed in (starts, ends)
    )
    return pa.table({"origin": origins.take(chunk_ids), "start": starts, "end": ends})


def _dense_ranks(values: pa.Array) -> np.ndarray:
    ranks = pc.rank(values, null_placement="at_start", tiebreaker="dense")
    return ranks.to_numpy().astype(np.int64)


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    ends = np.maximum.accumulate(ends)
    gaps = starts[1:] > ends[:-1]
    return np.append(starts[:1], starts[1:][gaps]), np.append(
        ends[:-1][gaps], ends[-1:]
    )


def _remove_spans(
    data: bytes, packed_spans: list[int] | None
) -> tuple[list[tuple[int, int]], bytes]:
    if not packed_spans:
        return [], data
    packed = np.sort(packed_spans)
    starts, ends = (
        bounds.tolist() for bounds in _merge_spans(packed >> 32, packed & 0xFFFFFFFF)
    )
    remaining_segments = (
        data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])
    )
    return list(zip(starts, ends)), b"".join(remaining_segments)
