"""Near-duplicate document clustering: circulant MinHash, LSH and exact Jaccard verification.

The result matches verifying every pair in every LSH bucket, but needs far fewer comparisons:

- Documents with identical shingle sets are collapsed into a single node.
- Each node is first compared only with its pivot, the most central node in any of its buckets.
  This connects a dense cluster of near duplicates in a linear number of comparisons.
- Nodes that are already connected are never compared. Nodes that share too few shingles with all
  other groups combined are pruned, which eliminates buckets caused by boilerplate.
- The remaining outliers (nodes outside a bucket's largest group, flagged by the ``stray`` column)
  are verified against the bucket in bounded-size tiles, one per pair of blocks. Each tile returns
  a spanning forest rather than every matching pair.
"""

from fractions import Fraction
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tagtide.llm.columns import (
    document_key,
    once_per_key,
    per_row,
    join_lookup,
    with_struct_fields,
    without_keys,
)
from tagtide.llm.minhash import CirculantMinHash, hash_shingles
from tagtide.llm.overlaps import find_spanning_edges
from tagtide.operators.balance import attach, broadcast_if_small
from tagtide.operators.graph.components import connected_components
from tagtide.runtime.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)

# Target shingles per block (one side of a tile). A fixed overhead per set bounds the row count.
BLOCK_SHINGLES = 2**19
_SHINGLES_PER_ROW = 512

# Above this many outliers in a bucket, another round of pivot comparisons is worth the cost.
MANY_STRAYS = 8192

# Estimated size of a document key and its node id in a broadcast table.
_KEY_BYTES = 96


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    false_negative_rate: float = 1e-6,
    seed: int = 0,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to rows of ``doc_id`` and ``text``.

    Two documents share an edge if the Jaccard similarity of their full shingle sets is at least
    ``threshold``. LSH banding misses an edge with probability at most ``false_negative_rate``, and
    verification rules out false positives. ``component_id`` is the minimum id in the connected
    component, and ``kept`` flags the document with that id.

    Null or blank texts have no shingles and match nothing. A null id is chosen only if the group
    has no other id. Rows with the same id and text count as one document and get the same result;
    if different texts in a group share the minimum id, only one of them is kept.
    """
    assignments = _assign_duplicate_groups(
        docs, shingle_words, threshold, false_negative_rate, seed
    )
    return join_lookup(docs, document_key(), assignments.drop("rows"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    false_negative_rate: float = 1e-6,
    seed: int = 0,
) -> DataFrame:
    """Return one row per :func:`group_near_duplicates` group, also dropping exact duplicates.

    The output has the same columns as ``docs``. Texts are joined only against the keys of dropped
    or repeated rows.
    """
    assignments = _assign_duplicate_groups(
        docs, shingle_words, threshold, false_negative_rate, seed
    )
    representatives = without_keys(
        docs, document_key(), assignments.filter("not kept").select("doc")
    )
    deduplicated = once_per_key(
        representatives,
        document_key(),
        assignments.filter("kept and rows > 1").select("doc"),
    )
    release(assignments)
    return deduplicated


def _assign_duplicate_groups(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    false_negative_rate: float,
    seed: int,
) -> DataFrame:
    """Return a materialized table with the group and row count (``rows``) of each ``doc``."""
    if shingle_words < 1 or not 0 < threshold <= 1 or not 0 < false_negative_rate < 1:
        raise ValueError(
            "shingle_words must be positive, threshold and miss_chance from 0 to 1"
        )
    minhash = CirculantMinHash.for_threshold(threshold, false_negative_rate, seed=seed)

    def compute_sketch(text: str | None) -> tuple:
        shingles = hash_shingles(text, shingle_words)
        buckets = minhash.buckets(shingles) if len(shingles) else None
        return xxh3_128_digest(shingles), len(shingles), buckets

    texts = docs.select(document_key().alias("doc"), "text")
    sketch_udf = per_row(
        compute_sketch, "digest binary, size long, buckets array<long>"
    )
    sketches = materialize(with_struct_fields(texts, sketch_udf("text")).drop("text"))
    min_doc = F.min(F.struct(F.isnull("doc.doc_id").alias("nameless"), "doc")).alias(
        "first"
    )
    nodes = materialize(
        sketches.filter(F.col("size") > 0)
        .groupBy("digest", "size")
        .agg(min_doc, F.first("buckets").alias("buckets"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    groups = _cluster_candidates(
        nodes, texts, shingle_words, Fraction(threshold).limit_denominator()
    )

    grouped = nodes.join(groups, "node", "left").withColumn(
        "group", F.coalesce("group", "node")
    )
    representatives = grouped.groupBy("group").agg(
        F.min("first")["doc"].alias("leader")
    )
    representative_by_digest = attach(grouped, representatives, "group").select(
        "digest", "leader"
    )
    representative = F.coalesce("leader", "doc")
    assignments = materialize(
        sketches.join(representative_by_digest, "digest", "left")
        .groupBy(
            "doc",
            F.col("size").alias("n_shingles"),
            representative["doc_id"].alias("component_id"),
            (representative == F.col("doc")).alias("kept"),
        )
        .agg(F.count("*").alias("rows"))
    )
    release(sketches, nodes, groups)
    return assignments


def _cluster_candidates(
    nodes: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return the ``group`` of every ``node`` that shares an LSH bucket with another node."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("mates"))
        .filter("mates > 1")
    )
    members = materialize(attach(node_buckets, shared_buckets, "bucket"))
    centralities = members.groupBy("node").agg(F.sum("mates").alias("centrality"))
    candidates, candidate_count = materialize_with_count(
        nodes.join(centralities, "node").select(
            "first.doc", "node", "size", "centrality"
        )
    )
    shingle_udf = per_row(
        lambda text: hash_shingles(text, shingle_words).view("int64"), "array<long>"
    )
    shingle_sets = materialize(
        texts.join(broadcast_if_small(candidates, candidate_count * _KEY_BYTES), "doc")
        .dropDuplicates(["node"])
        .select("node", "size", "centrality", shingle_udf("text").alias("shingles"))
    )
    edge_dfs = _find_spanning_edges(
        members.join(shingle_sets.drop("shingles"), "node"), shingle_sets, threshold
    )
    components = connected_components(
        candidates.select("node"), reduce(DataFrame.union, edge_dfs)
    )
    groups = materialize(components)
    release(members, candidates, shingle_sets, components, *edge_dfs)
    return groups


def _find_spanning_edges(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> list[DataFrame]:
    """Return DataFrames of verified edges that connect all similar nodes in each ``bucket``.

    During iteration, a node's ``group`` is the id of a node it is known to be connected to.
    """
    members = members.withColumns({"group": F.col("node"), "stray": F.lit(True)})
    edge_dfs, max_outliers = [], float("inf")
    while True:
        pairs = _select_pivot_pairs(members.filter("stray"))
        edge_dfs.append(materialize(_verify_pairs(pairs, shingle_sets, threshold)))
        with_pivots = members.join(edge_dfs[-1].toDF("node", "pivot"), "node", "left")
        regrouped = with_pivots.withColumn("group", F.coalesce("pivot", "group"))
        multi_group_members = materialize(_find_multi_group_buckets(regrouped))
        release(members)
        members, metrics = materialize_with_metrics(
            _find_multi_group_buckets(
                _prune_by_overlap_bound(multi_group_members, shingle_sets, threshold)
            ),
            strays=F.max("strays"),
        )
        release(multi_group_members)
        max_outliers, prev_max_outliers = metrics["strays"] or 0, max_outliers
        if max_outliers <= MANY_STRAYS or max_outliers > prev_max_outliers * 0.9:
            break
    if max_outliers:
        edge_dfs.append(
            materialize(_verify_block_pairs(members, shingle_sets, threshold))
        )
    release(members)
    return edge_dfs


def _select_pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair each ``node`` with its ``pivot``, the most central node in any of its buckets."""
    bucket_pivots = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node")).alias("best")
    )
    return (
        attach(members, bucket_pivots, "bucket")
        .groupBy("node")
        .agg(F.max("best")["node"].alias("pivot"))
        .filter(F.col("node") != F.col("pivot"))
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return pairs whose exact Jaccard similarity meets the threshold, as ``src`` and ``dst``."""
    node_shingles = shingle_sets.select("node", "size", "shingles")
    intersection_size = F.size(F.array_intersect("shingles", "pivot_shingles")).cast(
        "long"
    )
    return (
        pairs.join(node_shingles, "node")
        .join(node_shingles.toDF("pivot", "pivot_size", "pivot_shingles"), "pivot")
        .filter(
            _meets_jaccard_threshold(intersection_size, "size", "pivot_size", threshold)
        )
        .select(F.col("node").alias("src"), F.col("pivot").alias("dst"))
    )


def _find_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Return the members of multi-group buckets, with per-bucket outlier and block counts."""
    load = F.sum(F.col("size") + _SHINGLES_PER_ROW).alias("load")
    largest_group = F.max(F.struct("rows", "group", "load"))
    bucket_stats = (
        members.groupBy("bucket", "group")
        .agg(F.count("*").alias("rows"), load)
        .groupBy("bucket")
        .agg(
            largest_group["group"].alias("largest"),
            (F.sum("rows") - largest_group["rows"]).alias("strays"),
            F.ceil((F.sum("load") - largest_group["load"]) / BLOCK_SHINGLES).alias(
                "stray_blocks"
            ),
            F.ceil(F.sum("load") / BLOCK_SHINGLES).alias("blocks"),
        )
        .filter("strays > 0")
    )
    base_members = members.select("bucket", "node", "group", "size", "centrality")
    return attach(base_members, bucket_stats, "bucket").withColumn(
        "stray", F.col("group") != F.col("largest")
    )


def _prune_by_overlap_bound(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep only members that could match a node from another group in the same bucket.

    ``reach`` counts a node's shingles that also occur in any other group. It is an upper bound on
    the node's intersection size with any node outside its group.
    """
    nodes = members.select("node", "group").distinct()
    shingles = shingle_sets.join(nodes, "node").select(
        "node", "group", F.explode("shingles").alias("item")
    )
    shingle_flags = shingles.groupBy("item").agg(
        (F.min("group") != F.max("group")).alias("in_several")
    )
    cross_group_shingles = attach(
        shingles, shingle_flags.filter("in_several"), "item", "semi"
    )
    overlap_bounds = cross_group_shingles.groupBy("node").agg(
        F.count("*").alias("reach")
    )
    min_sizes = members.groupBy("bucket").agg(F.min("size").alias("smallest"))
    return (
        attach(members.join(overlap_bounds, "node"), min_sizes, "bucket")
        .withColumn("partner_size", F.greatest("smallest", "reach"))
        .filter(
            _meets_jaccard_threshold(F.col("reach"), "size", "partner_size", threshold)
        )
    )


def _verify_block_pairs(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Verify each block of a bucket's outliers against each block of all its members."""
    num_blocks, tile = F.col("blocks"), F.col("tile")
    row_start = F.pmod(F.xxhash64("node"), "stray_blocks") * num_blocks
    column_index = F.pmod(F.xxhash64("node"), num_blocks)
    row_tiles = F.when(
        F.col("stray"), F.sequence(row_start, row_start + num_blocks - 1)
    )
    column_tiles = F.sequence(
        column_index, F.col("stray_blocks") * num_blocks - 1, num_blocks
    )
    tiles = F.array_union(column_tiles, F.coalesce(row_tiles, F.array()))

    def verify_tile(table: pa.Table) -> pa.Table:
        return find_spanning_edges(
            table.filter(table["left"]), table.filter(table["right"]), threshold
        )

    return (
        members.join(shingle_sets.select("node", "shingles"), "node")
        .withColumn("tile", F.explode(tiles))
        .select(
            "bucket",
            "tile",
            "group",
            "shingles",
            (F.col("stray") & (tile - tile % num_blocks == row_start)).alias("left"),
            (tile % num_blocks == column_index).alias("right"),
        )
        .groupBy("bucket", "tile")
        .applyInArrow(verify_tile, "src long, dst long")
    )


def _meets_jaccard_threshold(
    intersection_size: Column, size: str, other_size: str, threshold: Fraction
) -> Column:
    union_size = F.col(size) + F.col(other_size) - intersection_size
    return intersection_size * threshold.denominator >= union_size * threshold.numerator
