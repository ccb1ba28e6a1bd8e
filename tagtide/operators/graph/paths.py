"""Graph traversals: multi-source shortest paths and root finding in forests."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.runtime.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)


def find_nearest_sources(cliques: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest source's ``label`` and distance in ``hops``.

    ``cliques`` has a ``clique`` ID and an array of mutually adjacent ``nodes``. ``sources`` has
    ``node`` and ``label``; ties are broken by the smallest label. The breadth-first search
    alternates between nodes and cliques, so cliques are never expanded into pairwise edges.
    Visited cliques are excluded from later iterations.
    """
    min_label = F.min("label").alias("label")
    frontier = sources.groupBy("node").agg(min_label)
    layers, to_release = [], []
    for hops in count():
        frontier, frontier_size = materialize_with_count(
            frontier.withColumn("hops", F.lit(hops))
        )
        layers.append(frontier)
        if not frontier_size:
            break
        memberships = cliques.select("clique", F.explode("nodes").alias("node"))
        reached_cliques = (
            memberships.join(frontier, "node").groupBy("clique").agg(min_label)
        )
        labelled = materialize(cliques.join(reached_cliques, "clique", "left"))
        release(*to_release)
        to_release = [labelled]
        cliques = labelled.filter("label IS NULL").drop("label")
        reached_nodes = (
            labelled.filter("label IS NOT NULL")
            .select(F.explode("nodes").alias("node"), "label")
            .groupBy("node")
            .agg(min_label)
        )
        # Edges are undirected, so a visited neighbour can only be in the last two layers.
        frontier = reached_nodes.join(
            reduce(DataFrame.union, layers[-2:]), "node", "left_anti"
        )
    release(*to_release)
    return reduce(DataFrame.union, layers)


def find_tree_roots(parents: DataFrame, forest: str) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` that has a ``parent``.

    ``forest`` names the column that identifies each forest; all must be acyclic. Uses pointer
    jumping, so a path of length n takes O(log n) iterations.
    """
    is_active = F.col("climbing")
    pointers = parents.select(
        forest,
        "node",
        F.col("parent").alias("root"),
        F.lit(1).alias("depth"),
        F.lit(True),
    ).toDF(forest, "node", "root", "depth", "climbing")
    to_release = []
    while True:
        pointers, metrics = materialize_with_metrics(
            pointers, climbing=F.count_if(is_active)
        )
        release(*to_release)
        to_release = [pointers]
        if not metrics["climbing"]:
            return pointers.drop("climbing")
        ancestors = pointers.toDF(
            forest, "root", "higher_root", "higher_depth", "higher_climbing"
        )
        joined = pointers.filter(is_active).join(ancestors, [forest, "root"], "left")
        pointers = pointers.filter(~is_active).union(
            joined.select(
                forest,
                "node",
                F.coalesce("higher_root", "root"),
                F.col("depth") + F.coalesce("higher_depth", F.lit(0)),
                F.coalesce("higher_climbing", F.lit(False)),
            )
        )
