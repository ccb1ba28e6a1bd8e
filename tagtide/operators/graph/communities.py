"""Community detection by parallel Louvain modularity optimisation (after Blondel et al., 2008)."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.numbers import total
from tagtide.operators.balance import attach
from tagtide.operators.graph.build import Graph
from tagtide.operators.graph.components import connected_components
from tagtide.runtime.scratch import materialize, materialize_with_metrics, release

# Maximum fraction of nodes moved per iteration. Moving all at once makes neighbours oscillate.
_MOVE_FRACTION = 0.7
_ROUNDING_TOLERANCE = 1e-9


def find_communities(graph: Graph, tolerance: float = 0.005) -> DataFrame:
    """Assign a community ``group`` to each ``name`` in an undirected graph with edge ``weight``.

    Nodes move between communities until the total modularity gain of their best moves is at most
    ``tolerance``. Each community is then contracted to one node, and this repeats until none moves.

    Every community is internally connected, and modularity is never lower than that of the
    connected components. The result is deterministic regardless of input partitioning.
    """
    strengths = graph.links.groupBy("src").sum("weight").toDF("node", "strength")
    members, metrics = materialize_with_metrics(
        graph.nodes.join(strengths, "node", "left")
        .fillna(0, ["strength"])
        .select("node", "name", "strength", F.col("node").alias("group")),
        strength=total("strength"),
    )
    total_strength = metrics["strength"]
    if not total_strength:
        return members.select("name", "group")

    nodes = members
    edges = graph.links
    to_release = []
    while optimised := _optimise_modularity(nodes, edges, total_strength, tolerance):
        new_groups = optimised.select("node", "group").toDF("group", "new_group")
        reassigned = members.join(new_groups, "group").withColumn(
            "group", F.col("new_group")
        )
        to_release += [members, optimised]
        members = materialize(reassigned.select(*members.columns))
        nodes, edges = _contract_graph(optimised, edges)
        release(*to_release)
        to_release = [nodes, edges]
    release(*to_release)

    # Split disconnected communities into their components, which can only improve modularity.
    intra_edges = _with_endpoint_groups(graph.links, members).filter(
        "src_group = dst_group AND src < dst"
    )
    members = connected_components(members.drop("group"), intra_edges)
    return _merge_low_modularity_splits(members, graph.links, total_strength)


class _MoveEvaluation(NamedTuple):
    """``nodes`` with their best community in ``choice``, and the total estimated gain of moving.

    ``modularity`` excludes the contribution internal to each node, which no move changes.
    """

    nodes: DataFrame
    modularity: float
    to_gain: float


def _optimise_modularity(
    nodes: DataFrame, edges: DataFrame, total_strength: int, tolerance: float
) -> DataFrame | None:
    """Apply local moves until convergence. Return None if the input has already converged."""
    best = _evaluate_moves(nodes, edges, total_strength)
    iteration, fraction = 0, _MOVE_FRACTION
    while best.to_gain > tolerance:
        iteration += 1
        is_sampled = (
            F.pmod(F.xxhash64("name", F.lit(iteration)), 2**20) < fraction * 2**20
        )
        new_group = F.when(is_sampled, F.col("choice")).otherwise(F.col("group"))
        trial = _evaluate_moves(
            best.nodes.withColumn("group", new_group), edges, total_strength
        )
        gain = trial.modularity - best.modularity
        # Individually good moves can lower modularity together. If so, roll back and sample fewer.
        fraction = (
            fraction / 2
            if gain < -_ROUNDING_TOLERANCE
            else min(fraction * 1.5, _MOVE_FRACTION)
        )
        best, discarded = (trial, best) if gain > _ROUNDING_TOLERANCE else (best, trial)
        release(discarded.nodes)
    if not iteration:
        release(best.nodes)
        return None
    return best.nodes


def _evaluate_moves(
    nodes: DataFrame, edges: DataFrame, total_strength: int
) -> _MoveEvaluation:
    current_groups = nodes.select(
        "node", "name", "strength", F.col("group").alias("home")
    )
    node_group_weights = (
        edges.join(nodes.select(F.col("node").alias("dst"), "group"), "dst")
        .select(F.col("src").alias("node"), "group", "weight")
        .union(nodes.select("node", "group", F.lit(0)))
        .groupBy("node", "group")
        .agg(F.sum("weight").alias("weight"))
    )
    group_strengths = nodes.groupBy("group").agg(
        F.sum("strength").alias("group_strength")
    )
    strength = F.col("strength")
    is_current_group = F.col("group") == F.col("home")
    other_strength = F.col("group_strength") - F.when(
        is_current_group, strength
    ).otherwise(0)
    score = (
        F.col("weight") - strength * (other_strength / total_strength)
    ) / total_strength
    scored, metrics = materialize_with_metrics(
        attach(node_group_weights, group_strengths, "group")
        .join(current_groups, "node")
        .groupBy(*current_groups.columns)
        .agg(
            F.max_by("group", F.struct(score, is_current_group, "group")).alias(
                "choice"
            ),
            F.max(score).alias("best"),
            F.max(F.when(is_current_group, score)).alias("now"),
        )
        .withColumnRenamed("home", "group"),
        modularity=F.sum("now"),
        to_gain=2 * F.sum(F.col("best") - F.col("now")),
    )
    return _MoveEvaluation(scored, metrics["modularity"], metrics["to_gain"])


def _contract_graph(
    members: DataFrame, edges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Contract each community to one node in a singleton community; return the nodes and edges."""
    nodes = members.groupBy("group").agg(
        F.col("group").alias("node"),
        F.min("name").alias("name"),
        F.sum("strength").alias("strength"),
    )
    return materialize(nodes), materialize(_aggregate_intergroup_edges(edges, members))


def _aggregate_intergroup_edges(edges: DataFrame, members: DataFrame) -> DataFrame:
    return (
        _with_endpoint_groups(edges, members)
        .filter("src_group != dst_group")
        .groupBy(F.col("src_group").alias("src"), F.col("dst_group").alias("dst"))
        .agg(F.sum("weight").alias("weight"))
    )


def _with_endpoint_groups(edges: DataFrame, members: DataFrame) -> DataFrame:
    for side in ("src", "dst"):
        edges = edges.join(
            members.select("node", "group").toDF(side, f"{side}_group"), side
        )
    return edges


def _merge_low_modularity_splits(
    members: DataFrame, edges: DataFrame, total_strength: int
) -> DataFrame:
    """Merge a component's communities if their cut weight is at least that expected at random."""
    cut_edges = materialize(
        _aggregate_intergroup_edges(edges, members).withColumnRenamed("weight", "cut")
    )
    groups = (
        members.select(F.col("group").alias("node"), "strength", F.lit(0).alias("cut"))
        .union(cut_edges.select("src", F.lit(0), "cut"))
        .groupBy("node")
        .agg(F.sum("strength").alias("strength"), F.sum("cut").alias("cut"))
    )
    components = connected_components(groups, cut_edges).withColumnRenamed(
        "group", "component"
    )
    strength = F.col("strength")
    expected_cut = (F.sum(strength) ** 2 - F.sum(strength**2)) / total_strength
    cut_quality = components.groupBy("component").agg(
        (F.sum("cut") >= expected_cut).alias("poor")
    )
    groups_to_merge = attach(
        components, cut_quality.filter("poor"), "component"
    ).select(F.col("node").alias("group"), "component")
    return members.join(groups_to_merge, "group", "left").select(
        "name", F.coalesce("component", "group").alias("group")
    )
