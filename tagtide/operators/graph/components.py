"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.balance import attach
from tagtide.operators.graph.build import add_reverse_edges
from tagtide.runtime.scratch import materialize, materialize_with_count, release

_STEPS = ("old", "near", "far")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``group`` column to ``nodes`` that identifies each node's connected component.

    Each iteration maps a node to whichever has the lowest hash: itself, its lowest-hash neighbour,
    or that neighbour's lowest-hash neighbour. A star of any size contracts in one iteration, and
    any graph shrinks by a constant factor, so even a long path takes O(log n) iterations.
    """
    mappings, to_release = [], []
    edges, edge_count = materialize_with_count(_simplify_edges(edges))
    while edge_count:
        seed = F.lit(len(mappings))
        min_neighbours = materialize(
            add_reverse_edges(edges)
            .groupBy("src")
            .agg(F.min_by("dst", F.xxhash64("dst", seed)))
            .toDF("old", "near")
        )
        hashed = [
            F.struct(F.xxhash64(name, seed), F.col(name).alias("node"))
            for name in _STEPS
        ]
        composed = min_neighbours.join(min_neighbours.toDF("near", "far"), "near")
        mappings.append(composed.select("old", F.least(*hashed)["node"].alias("new")))
        contracted = _remap_column(
            _remap_column(edges, "src", mappings[-1]), "dst", mappings[-1]
        )
        previous_edges = edges
        edges, edge_count = materialize_with_count(_simplify_edges(contracted))
        release(previous_edges)
        to_release.append(min_neighbours)
    release(edges)

    components = nodes.withColumn("group", F.col("node"))
    if not mappings:
        return components
    # Compose from the last (smallest) mapping, so each join is only as large as its own iteration.
    final_mapping = mappings.pop()
    for mapping in reversed(mappings):
        composed = _remap_column(mapping.toDF("node", "group"), "group", final_mapping)
        final_mapping = composed.select("node", "group").toDF("old", "new")
    components = materialize(_remap_column(components, "group", final_mapping))
    release(*to_release)
    return components


def label_groups(members: DataFrame) -> DataFrame:
    """Return each ``name`` with the minimum name (``least_name``) and ``size`` of its ``group``."""
    group_stats = members.groupBy("group").agg(
        F.min("name").alias("least_name"), F.count("*").alias("size")
    )
    return attach(members, group_stats, "group").select("name", "least_name", "size")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    return edges.filter(F.col("src") != F.col("dst")).select(*endpoints).distinct()


def _remap_column(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Apply an ``old`` to ``new`` mapping to ``column``, leaving unmatched values unchanged."""
    joined = df.join(mapping.toDF(column, "new"), column, "left")
    return joined.withColumn(column, F.coalesce("new", column)).drop("new")
