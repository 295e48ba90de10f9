"""Connected components of a graph stored as an edge list.

This is the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The edge list never grows, and a chain of n nodes takes about log n iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.joins import skew_join
from waybill.scratch import scratch_table


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    ``edge_list`` has two node columns, in either order. Root nodes have no row of their own in the result.
    """
    pairs = edge_list.toDF("a", "b").where("a != b")
    edges = scratch_table(
        pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS parent").distinct()
    )
    while True:
        large_star_edges = scratch_table(_large_star(edges))
        edges = scratch_table(_small_star(large_star_edges))
        if edges.where("moved").isEmpty():
            return edges.selectExpr("node", "parent AS root")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _distinct_edges(df: DataFrame, node: str, parent: str, moved: str) -> DataFrame:
    edges = df.selectExpr(f"{node} AS node", f"{parent} AS parent", f"{moved} AS moved")
    return edges.groupBy("node", "parent").agg(F.bool_or("moved").alias("moved"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    joined = skew_join(
        edges, _min_parents(edges).withColumnRenamed("node", "parent"), "parent", "left"
    )
    return _distinct_edges(
        joined, "node", "coalesce(least, parent)", moved="least IS NOT NULL"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and link its other parents to that one."""
    joined = skew_join(edges, _min_parents(edges), "node")
    return _distinct_edges(
        joined,
        "if(parent = least, node, parent)",
        "least",
        moved="moved OR parent != least",
    )
