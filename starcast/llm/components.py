"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starcast.operators.joins import lookup_all
from starcast.sources.sized import SizedTable, materialize


def connected_components(edges: DataFrame) -> SizedTable:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` holds undirected edges as two integer columns. Root nodes get no row in the result.

    In each iteration, a node's parent is the minimum of its smaller neighbours. Edges to a parent
    are redirected to the grandparent (pointer jumping), and other edges to their endpoints'
    parents, until every component is a star graph. This converges in few iterations even for long
    chains, and the edge count never grows.
    """
    current_edges = _canonicalize_edges(edges)
    while True:
        parents = materialize(
            current_edges.frame.groupBy("node").agg(F.min("root").alias("parent"))
        )
        root_parents = parents.select(
            col("node").alias("root"), col("parent").alias("above_root")
        )
        joined = lookup_all(
            current_edges.frame, [(parents, ["node"]), (root_parents, ["root"])]
        )
        if (
            parents.n_rows == current_edges.n_rows
            and joined.where("above_root IS NOT NULL").isEmpty()
        ):
            return current_edges
        next_edges = joined.selectExpr(
            "if(root = parent, node, parent)", "nvl(above_root, root)"
        )
        current_edges = _canonicalize_edges(next_edges)


def _canonicalize_edges(edges: DataFrame) -> SizedTable:
    """Orient edges from ``node`` to the smaller ``root``, dropping self-loops and duplicates."""
    pairs = edges.toDF("a", "b").where("a != b")
    return materialize(
        pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
    )
