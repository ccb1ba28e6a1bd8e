"""PageRank with a guaranteed relative error bound for every node."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.balance import attach, choose_iterative_join
from tagtide.operators.graph.build import Graph
from tagtide.runtime.scratch import materialize_with_metrics, release

_CHECKPOINT_INTERVAL = 8


def pagerank(
    graph: Graph, damping: float = 0.85, tolerance: float = 0.008
) -> DataFrame:
    """Add ``rank`` to the nodes of a directed graph, normalised to a mean of 1.

    Each node starts with unit mass and propagates a ``damping`` fraction of the mass it receives;
    its rank is the accumulated total. Teleportation and dangling nodes both distribute mass
    uniformly, so they only scale the ranks and need no separate step.

    After k iterations, the relative underestimate of any rank is bounded both by the maximum mass
    received in the last iteration and by k times the maximum relative rank increase in that
    iteration. Iteration stops once either bound is within ``tolerance``.
    """
    out_degrees = graph.links.groupBy("src").agg(F.count("*").alias("degree"))
    # Self-loops carry each node's rank through an iteration without an extra join.
    self_loops = graph.nodes.select("node", "node", F.lit(0))
    edges, degree_stats = materialize_with_metrics(
        attach(graph.links, out_degrees, "src")
        .select("src", "dst", "degree")
        .union(self_loops),
        widest=F.max("degree"),
    )
    join = choose_iterative_join(degree_stats["widest"] or 0)

    rank = F.col("rank")
    received = F.col("received")
    is_loop = F.col("degree") == 0
    incoming = F.sum(F.when(is_loop, 0).otherwise(received / F.col("degree"))) * damping
    aggs = [
        (F.max(F.when(is_loop, rank)) + incoming).alias("rank"),
        incoming.alias("received"),
    ]
    receiver = F.col("dst").alias("src")
    ranks = graph.nodes.select("node", F.lit(1.0), F.lit(1.0)).toDF(
        "src", "rank", "received"
    )
    iterations = 0
    while True:
        previous_ranks = ranks
        for _ in range(_CHECKPOINT_INTERVAL):
            ranks = join(edges, ranks, "src").groupBy(receiver).agg(*aggs)
        iterations += _CHECKPOINT_INTERVAL
        error_bound = F.least(
            F.max(received), F.max(received / (rank - received)) * iterations
        )
        ranks, metrics = materialize_with_metrics(
            ranks, error=error_bound, mean=F.avg(rank)
        )
        release(previous_ranks)
        if metrics["error"] is None or metrics["error"] <= tolerance:
            release(edges)
            normalised = ranks.select("src", rank / metrics["mean"]).toDF(
                "node", "rank"
            )
            return graph.nodes.join(normalised, "node")
