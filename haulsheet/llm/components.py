"""Compute connected components using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, count_if, greatest, least

from haulsheet.operators.skew import BROADCAST_ROWS, lookup_join
from haulsheet.sources.workspace import store_with

EDGES_PER_FILE = 250_000


def _orient_edges(links: DataFrame) -> DataFrame:
    """Drop self-loops and direct each ``a, b`` link from the larger node to the smaller one."""
    return links.filter("a != b").withColumns(
        {"node": greatest("a", "b"), "parent": least("a", "b")}
    )


def _shortcut(edges: DataFrame, edge_count: int) -> DataFrame:
    """Shortcut each node to its minimum grandparent and hook its other parents to the smallest."""
    min_parents = edges.groupBy("node").agg(F.min("parent"))
    min_parents = (
        broadcast(min_parents) if edge_count <= BROADCAST_ROWS else min_parents
    )
    joined = lookup_join(edges, min_parents.toDF("node", "lowest"), ["node"])
    joined = lookup_join(joined, min_parents.toDF("parent", "grandparent"), ["parent"])
    links = joined.selectExpr(
        "if(parent = lowest, node, lowest) AS a",
        "nvl(grandparent, parent) AS b",
        "parent != lowest OR grandparent IS NOT NULL AS moved",
    )
    return (
        _orient_edges(links)
        .groupBy("node", "parent")
        .agg(F.max("moved").alias("moved"))
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node. A root is the minimum node in its component.

    ``links`` must have two columns of the same orderable type. Each iteration hooks and shortcuts
    (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019), which
    halves long paths and never increases the edge count. Adjacency lists are never collected. Each
    iteration is materialized, with the number of files scaled to the edge count.
    """
    metric_exprs = {"edges": count("*"), "moved": count_if("moved")}
    initial_edges = _orient_edges(links.toDF("a", "b")).selectExpr(
        "node", "parent", "true AS moved"
    )
    edges, metrics = store_with(initial_edges.distinct(), **metric_exprs)
    while metrics["moved"]:
        next_edges = _shortcut(edges.drop("moved"), metrics["edges"])
        num_files = 1 + metrics["edges"] // EDGES_PER_FILE
        edges, metrics = store_with(next_edges.coalesce(num_files), **metric_exprs)
    return edges.selectExpr("node", "parent AS root")
