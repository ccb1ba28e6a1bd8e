"""Build graphs with integer node IDs, so iterative algorithms avoid shuffling strings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.runtime.scratch import materialize


@dataclass(frozen=True)
class Graph:
    """A node table ``nodes`` (``node``, ``name``) and an edge list ``links`` (``src``, ``dst``).

    Node IDs increase in name order, so comparisons between nodes are deterministic even though
    the IDs themselves may differ between runs.
    """

    nodes: DataFrame
    links: DataFrame


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    endpoints = F.stack(F.lit(2), "src", "dst", "dst", "src").alias("src", "dst")
    return edges.select(
        endpoints, *(name for name in edges.columns if name not in ("src", "dst"))
    )


def build_graph(names: DataFrame, edges: DataFrame, directed: bool) -> Graph:
    """Assign IDs to the distinct ``name`` rows and map the endpoints of ``edges`` to those IDs.

    Other columns of both inputs are kept. An undirected graph stores each edge in both directions.
    """
    nodes = materialize(
        names.orderBy("name").withColumn("node", F.monotonically_increasing_id())
    )
    for endpoint in ("src", "dst"):
        node_ids = nodes.select(F.col("name").alias(endpoint), "node")
        edges = (
            edges.join(node_ids, endpoint)
            .drop(endpoint)
            .withColumnRenamed("node", endpoint)
        )
    return Graph(nodes, materialize(edges if directed else add_reverse_edges(edges)))
