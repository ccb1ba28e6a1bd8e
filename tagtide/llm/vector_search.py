"""Exact top-k inner product search using a vector-approximation file (Weber et al., 1998).

The index quantises each vector to a grid cell, using at most one byte per dimension. A cell gives
lower and upper bounds on the distance to a query. Distance here is the negated inner product, so a
lower bound on the distance is an upper bound on the score. The ``floor`` and ``ceiling`` columns
hold the lower and upper score bounds.

1. Filter: slabs (groups of index blocks) are scanned against batches of queries. A vector is pruned
   once its upper bound is below the query's threshold (``bar``), the ``k``-th highest lower bound.
   The scan runs in passes of increasing size, each starting from the thresholds of earlier passes.
   Ignoring ties, the number of bounds stored per query is therefore logarithmic in the index size.
2. Rerank: only the remaining candidates are fetched. They are scored in descending order of upper
   bound, until the ``k``-th best score exceeds the next upper bound.
"""

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.operators.balance import attach
from tagtide.operators.ranking import top_k_per_group
from tagtide.runtime.scratch import materialize, materialize_with_count, release

# Bounds are widened by this fraction of the maximum possible score to cover rounding error.
_ROUNDING_TOLERANCE = 1e-12

# Maximum number of a query's candidates to rerank in one group.
_SHARE_ROWS = 4096

# Blocks scanned per task, and the factor by which the scanned part of the index grows each pass.
_SLAB_BLOCKS = 16
_SWEEP_GROWTH = 8


@dataclass(frozen=True)
class VectorFile:
    """An index of ``exact`` vectors, by ``block`` and ``entry``, and their quantised ``cells``."""

    exact: DataFrame
    cells: DataFrame
    blocks: int
    max_k: int

    @classmethod
    def build(
        cls, vectors: DataFrame, max_k: int, bits: int = 8, block_rows: int = 2048
    ) -> "VectorFile":
        """Index rows of ``vec_id`` and ``embedding`` for searches of up to ``max_k`` results.

        Ties are broken by lowest id, so only the first ``max_k + 1`` duplicates of a vector can be
        returned, and the rest are dropped. Each block has its own grid of ``2**bits`` steps.
        """
        if max_k < 1 or not 1 <= bits <= 8:
            raise ValueError("max_k must be positive, and bits from 1 to 8")
        eligible_vectors = top_k_per_group(
            _filter_valid_vectors(vectors), ["embedding"], ["vec_id"], max_k + 1
        )
        exact, num_vectors = materialize_with_count(
            eligible_vectors.select(
                "vec_id", "embedding", F.monotonically_increasing_id().alias("entry")
            )
        )
        num_blocks = max(math.ceil(num_vectors / block_rows), 1)
        exact = exact.withColumn("block", _hash_bucket("vec_id", num_blocks))
        cells = exact.groupBy("block").applyInArrow(
            lambda block: _quantise_block(block, bits),
            "block long, entries array<long>, id_starts array<long>, "
            "origin array<double>, step array<double>, codes binary",
        )
        return cls(exact, materialize(cells), num_blocks, max_k)

    def search(self, queries: DataFrame, k: int, block_rows: int = 1024) -> DataFrame:
        """Return each query's top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        ``queries`` has ``vec_id`` and ``embedding``. Ranks start at 1, and a query never matches
        its own id. A small index may return fewer than ``k`` results, and an empty table none.

        Indexed and query rows are ignored if the id or vector is null, or a component is null or
        not finite. Shorter vectors are zero-padded. Duplicate rows count once, and an id with
        several vectors gets its highest score.
        """
        if not 1 <= k <= self.max_k:
            raise ValueError(f"This file answers for k from 1 to {self.max_k}")
        # Deduplicate query vectors, and fetch one extra result in case a self-match is dropped.
        search_k = k + 1
        valid_queries = _filter_valid_vectors(queries).toDF("query_id", "query")
        distinct_queries, num_queries = materialize_with_count(
            valid_queries.select("query")
            .distinct()
            .withColumn("query_no", F.monotonically_increasing_id())
        )
        candidates = self._candidates(
            distinct_queries, max(math.ceil(num_queries / block_rows), 1), search_k
        )
        id_type = self.exact.schema["vec_id"].dataType.simpleString()
        scored = (
            candidates.join(self.exact, "entry")
            .join(distinct_queries, "query_no")
            .groupBy("query_no", "share")
            .applyInArrow(
                lambda group: _rerank_candidates(group, search_k),
                f"query_no long, vec_id {id_type}, score double",
            )
            .join(valid_queries.join(distinct_queries, "query"), "query_no")
            .filter(F.col("vec_id") != F.col("query_id"))
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
        )
        top_matches = top_k_per_group(
            scored, ["query_id"], [F.desc("score"), "vec_id"], k
        )
        return top_matches.select(
            "query_id", F.col("position").alias("rank"), "vec_id", "score"
        )

    def _candidates(
        self, queries: DataFrame, num_batches: int, search_k: int
    ) -> DataFrame:
        """Return ``query_no``, ``entry`` and ``ceiling`` for candidates left after pruning.

        Queries with many candidates have them hashed into several buckets (``share``).
        """
        num_slabs = math.ceil(self.blocks / _SLAB_BLOCKS)
        initial_queries = queries.withColumn("bar", F.lit(None).cast("double"))
        candidates = _prune_by_threshold(
            self._bounds(initial_queries, num_batches, range(1), search_k), search_k
        )
        next_slab = 1
        while next_slab < num_slabs:
            slab_range = range(next_slab, min(next_slab * _SWEEP_GROWTH, num_slabs))
            with_thresholds = queries.join(
                _compute_score_thresholds(candidates, search_k), "query_no", "left"
            )
            bounds = candidates.unionByName(
                self._bounds(with_thresholds, num_batches, slab_range, search_k)
            )
            previous_candidates = candidates
            candidates = _prune_by_threshold(bounds, search_k)
            next_slab = slab_range.stop
            release(previous_candidates)
        bucket_counts = candidates.groupBy("query_no").agg(
            F.ceil(F.count("*") / _SHARE_ROWS).alias("shares")
        )
        return attach(candidates, bucket_counts, "query_no").select(
            "query_no",
            "entry",
            "ceiling",
            _hash_bucket("entry", F.col("shares")).alias("share"),
        )

    def _bounds(
        self, queries: DataFrame, num_batches: int, slab_range: range, search_k: int
    ) -> DataFrame:
        """Return score bounds for entries in ``slab_range`` that may reach a query's threshold."""
        threshold = F.coalesce("bar", F.lit(-math.inf)).alias("bar")
        query_tiles = (
            queries.groupBy(_hash_bucket("query_no", num_batches).alias("batch"))
            .agg(
                F.collect_list(F.struct("query_no", "query", threshold)).alias(
                    "queries"
                )
            )
            .withColumn("slab", _explode_range(slab_range))
            .groupBy("slab", "batch")
        )
        index_tiles = (
            self.cells.withColumn("slab", F.floor(F.col("block") / _SLAB_BLOCKS))
            .filter(F.col("slab").between(slab_range[0], slab_range[-1]))
            .withColumn("batch", _explode_range(range(num_batches)))
            .groupBy("slab", "batch")
        )
        return index_tiles.cogroup(query_tiles).applyInArrow(
            lambda slab, batch: _compute_score_bounds(slab, batch, search_k),
            "query_no long, entry long, floor double, ceiling double",
        )


def _compute_score_thresholds(bounds: DataFrame, search_k: int) -> DataFrame:
    """Return each query's ``search_k``-th highest lower bound as ``bar``, if it has that many."""
    top_lower_bounds = top_k_per_group(
        bounds, ["query_no"], [F.desc("floor")], search_k
    )
    return top_lower_bounds.filter(F.col("position") == search_k).selectExpr(
        "query_no", "floor AS bar"
    )


def _prune_by_threshold(bounds: DataFrame, search_k: int) -> DataFrame:
    """Drop rows whose upper bound is below their query's threshold and materialize the rest."""
    bounds = materialize(bounds)
    candidates = materialize(
        attach(bounds, _compute_score_thresholds(bounds, search_k), "query_no", "left")
        .filter(F.col("bar").isNull() | (F.col("ceiling") >= F.col("bar")))
        .drop("bar")
    )
    release(bounds)
    return candidates


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    typed = vectors.select("vec_id", F.col("embedding").cast("array<double>"))
    return typed.filter(F.col("vec_id").isNotNull() & is_finite).distinct()


def _hash_bucket(name: str, parts: Column | int) -> Column:
    return F.pmod(F.xxhash64(name), F.lit(parts))


def _explode_range(values: range) -> Column:
    return F.explode(F.sequence(F.lit(values[0]).cast("long"), F.lit(values[-1])))


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Stack vectors as rows, zero-padded to the longest vector and to at least ``min_width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _quantise_block(block: pa.Table, bits: int) -> pa.Table:
    block = block.sort_by("vec_id")
    vectors = _to_padded_matrix(block["embedding"])
    origin = vectors.min(axis=0)
    step = (vectors.max(axis=0) - origin) / 2**bits
    codes = np.minimum((vectors - origin) // np.where(step > 0, step, 1), 2**bits - 1)
    return pa.table(
        {
            "block": block["block"][:1],
            "entries": [block["entry"].to_numpy()],
            "id_starts": [np.unique(block["vec_id"].to_numpy(), return_index=True)[1]],
            "origin": [origin],
            "step": [step],
            "codes": [codes.astype(np.uint8).tobytes()],
        }
    )


def _compute_score_bounds(slab: pa.Table, batch: pa.Table, search_k: int) -> pa.Table:
    """Compute a slab's score bounds block by block, pruning against running query thresholds."""
    if not len(slab) or not len(batch):
        return pa.table({})
    query_numbers, vectors, thresholds = batch["queries"][0].values.flatten()
    queries = _to_padded_matrix(
        vectors, pc.max(pc.list_value_length(slab["step"])).as_py()
    )
    top_lower_bounds = np.repeat(thresholds.to_numpy()[:, None], search_k, axis=1)
    block_results = []
    for block in range(len(slab)):
        entries, id_starts, origin, step = (
            slab[name][block].values.to_numpy()
            for name in ("entries", "id_starts", "origin", "step")
        )
        codes = np.frombuffer(slab["codes"][block].as_py(), np.uint8)
        centres = origin + (codes.reshape(len(entries), len(step)) + 0.5) * step
        truncated_queries = queries[:, : len(step)]
        approx_scores = truncated_queries @ centres.T
        max_error = np.abs(truncated_queries) @ (
            step / 2 + _ROUNDING_TOLERANCE * (np.abs(origin) + 256 * step)
        )

        # Each id counts once towards the threshold, so only its first vector gets a lower bound.
        lower_bounds = approx_scores - max_error[:, None]
        lower_bounds[:, np.setdiff1d(np.arange(len(entries)), id_starts)] = -np.inf
        top_lower_bounds = np.partition(
            np.hstack([top_lower_bounds, lower_bounds]), -search_k, axis=1
        )[:, -search_k:]
        upper_bounds = approx_scores + max_error[:, None]
        query_idx, row_idx = np.nonzero(upper_bounds >= top_lower_bounds[:, :1])
        block_results.append(
            (
                query_idx,
                entries[row_idx],
                lower_bounds[query_idx, row_idx],
                upper_bounds[query_idx, row_idx],
            )
        )
    query_idx, entry, lower_bound, upper_bound = map(
        np.concatenate, zip(*block_results)
    )
    bounds = {
        "query_no": query_numbers.take(query_idx),
        "entry": entry,
        "floor": lower_bound,
        "ceiling": upper_bound,
    }
    return pa.table(bounds).filter(upper_bound >= top_lower_bounds[query_idx, 0])


def _rerank_candidates(candidates: pa.Table, k: int) -> pa.Table:
    """Score one query's candidates by descending upper bound until none can enter the top ``k``."""
    query = candidates["query"][0].values.to_numpy()
    upper_bounds = candidates["ceiling"].to_numpy()
    scored_indices, scores, top_scores = [], [], {}
    for row_idx in np.argsort(-upper_bounds).tolist():
        if len(top_scores) == k and upper_bounds[row_idx] < min(top_scores.values()):
            break
        vector = candidates["embedding"][row_idx].values.to_numpy()
        score = float(query[: len(vector)] @ vector[: len(query)])
        scored_indices.append(row_idx)
        scores.append(score)
        vec_id = candidates["vec_id"][row_idx].as_py()
        top_scores[vec_id] = max(score, top_scores.get(vec_id, score))
        top_scores = dict(
            heapq.nsmallest(k, top_scores.items(), key=lambda item: (-item[1], item[0]))
        )
    scored = (
        candidates.select(["query_no", "vec_id"])
        .take(scored_indices)
        .append_column("score", [scores])
    )
    return scored.filter(pc.field("vec_id").isin(list(top_scores)))
