"""K-core decomposition by h-index iteration (Montresor, De Pellegrini and Miorandi, 2013)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.balance import choose_iterative_join
from tagtide.operators.graph.build import Graph
from tagtide.runtime.scratch import materialize, materialize_with_metrics, release

_CHECKPOINT_INTERVAL = 4


def compute_core_numbers(graph: Graph) -> DataFrame:
    """Return the ``degree`` and exact ``core`` number for each ``name`` in an undirected graph.

    ``graph.nodes`` must include ``floor``, a lower bound on the core number; 0 is always valid.

    Each estimate starts at the degree and is lowered to the h-index of the neighbours' estimates
    until none changes. A node has converged once its estimate reaches its lower bound or lies
    outside the range of values that are still changing. Edges that can no longer affect the result
    are pruned, so later iterations process less data.
    """
    degrees = graph.links.groupBy(F.col("src").alias("node")).agg(
        F.count("*").alias("degree")
    )
    nodes, degree_stats = materialize_with_metrics(
        graph.nodes.join(degrees, "node", "left").fillna(0, ["degree"]),
        widest=F.max("degree"),
    )
    join = choose_iterative_join(degree_stats["widest"] or 0)
    estimates = nodes.select(
        F.col("node").alias("dst"), F.col("degree").alias("core"), "floor"
    )
    # Self-loops carry each node's own estimate through an iteration without an extra join.
    edges = graph.links.select("src", "dst").union(nodes.select("node", "node"))
    core = F.col("core")
    floor = F.col("floor")
    has_decreased = F.col("core") < F.col("before")
    to_release = []
    while True:
        converged = estimates.filter(core == floor)
        active = estimates.filter(core > floor)
        edges = materialize(_filter_active_edges(edges, active, estimates))
        dynamic = edges.filter("core IS NULL").drop("core")
        fixed = edges.filter("core IS NOT NULL")
        for _ in range(_CHECKPOINT_INTERVAL):
            active = _compute_h_indices(
                join(dynamic, active.select("dst", "core"), "dst").unionByName(fixed)
            )
        estimates, metrics = materialize_with_metrics(
            active.unionByName(converged, allowMissingColumns=True),
            lowest=F.min(F.when(has_decreased, core)),
            highest=F.max(F.when(has_decreased, F.col("before"))),
        )
        release(*to_release)
        to_release = [edges, estimates]
        if metrics["lowest"] is None:
            release(edges)
            result = nodes.join(estimates.withColumnRenamed("dst", "node"), "node")
            return result.select("name", "degree", "core")
        can_change = (core > metrics["lowest"]) & (core <= metrics["highest"])
        new_floor = F.when(
            can_change, F.greatest(floor, F.lit(metrics["lowest"]))
        ).otherwise(core)
        estimates = estimates.select("dst", "core", new_floor.alias("floor"))


def _filter_active_edges(
    edges: DataFrame, active: DataFrame, estimates: DataFrame
) -> DataFrame:
    """Keep edges from active nodes to neighbours whose estimate exceeds the node's ``floor``.

    ``ceiling`` is the node's current estimate. ``core`` is the neighbour's estimate if no further
    decrease in it can affect the node, and null otherwise.
    """
    is_fixed = F.col("neighbour_floor") >= F.least("core", "ceiling")
    return (
        edges.select("src", "dst")
        .join(active.toDF("src", "ceiling", "floor"), "src")
        .join(estimates.toDF("dst", "core", "neighbour_floor"), "dst")
        .filter("core > floor")
        .select(
            "src",
            "dst",
            "floor",
            "ceiling",
            F.when(is_fixed, F.col("core")).alias("core"),
        )
    )


def _compute_h_indices(messages: DataFrame) -> DataFrame:
    """For each ``src``, compute the largest h such that h neighbours have a ``core`` of at least h.

    Neighbours are pre-aggregated by level, so a high-degree node contributes only one row per
    level to the window.
    """
    return (
        messages.selectExpr(
            "src", "floor", "least(core, ceiling) AS level", "src = dst AS own"
        )
        .groupBy("src", "floor", "level")
        .agg(F.expr("count_if(NOT own) AS neighbours"), F.expr("max(own) AS own"))
        .selectExpr(
            "*",
            "sum(neighbours) OVER (PARTITION BY src ORDER BY level DESC) AS at_least",
        )
        .groupBy("src", "floor")
        .agg(
            F.expr("max(least(level, at_least)) AS h"),
            F.expr("max(if(own, level, 0)) AS before"),
        )
        .selectExpr("src AS dst", "greatest(h, floor) AS core", "floor", "before")
    )
