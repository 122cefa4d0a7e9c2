"""Connected components and PageRank on edge tables.

Both algorithms iterate over joins and aggregations. Each pass is checkpointed to shared storage,
which truncates the lineage and lets the job survive executor loss.
"""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, try_divide

from haulsheet.operators.skew import BROADCAST_ROWS, lookup_join
from haulsheet.sources.workspace import materialize, store, store_with

BATCHES_PER_CONTRACTION = 100
STEPS_PER_PASS = 3
DAMPING = 0.85
TOLERANCE = 1e-11


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each bounded chunk of edges into stars rooted at each component's minimum node."""
    while chunk := list(islice(batches, BATCHES_PER_CONTRACTION)):
        endpoints = pa.chunked_array(
            [batch[end] for end in ("node", "parent") for batch in chunk]
        )
        node_ids = pc.unique(endpoints).sort()
        left, right = pc.index_in(endpoints, node_ids).to_numpy().reshape(2, -1)
        root = np.arange(len(node_ids))
        while (root[left] != root[right]).any():
            low, high = np.sort([root[left], root[right]], axis=0)
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
        non_roots = np.flatnonzero(root != np.arange(len(node_ids)))
        yield pa.record_batch(
            {"node": node_ids.take(non_roots), "parent": node_ids.take(root[non_roots])}
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (name, has_parent)")
    node_flags = endpoints.groupBy("name").agg(
        expr("sum(has_parent) > 0 AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def _with_min_parent(edges: DataFrame, end: str) -> DataFrame:
    """Add ``lowest``, the minimum parent of the node in each edge's ``end`` column."""
    min_parents = edges.groupBy(col("node").alias(end)).agg(
        F.min("parent").alias("lowest")
    )
    return lookup_join(edges, min_parents, [end])


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node. A root is its component's minimum node.

    ``links`` has two string columns. Large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) halve long chains in each pass. They use only
    aggregations and splittable joins, so no adjacency list is ever collected.
    """

    def contract(edges: DataFrame) -> DataFrame:
        return edges.distinct().mapInArrow(
            _contract_edges, "node string, parent string"
        )

    edges = materialize(contract(links.toDF("node", "parent")))
    while not _is_star_forest(edges):
        large_star = _with_min_parent(edges, "parent").selectExpr(
            "node", "nvl(lowest, parent) AS parent"
        )
        small_star = _with_min_parent(materialize(large_star), "node").selectExpr(
            "if(parent = lowest, node, parent) AS node", "lowest AS parent"
        )
        edges = store(contract(small_star))
    return edges.toDF("node", "root")


def _join_origin_nodes(
    edges: DataFrame, nodes: DataFrame, node_count: int, *columns: str
) -> DataFrame:
    """Join origin node columns to the edges, broadcasting a small node table to avoid a shuffle."""
    origins = nodes.selectExpr("node AS origin", *columns)
    origins = broadcast(origins) if node_count <= BROADCAST_ROWS else origins
    return lookup_join(edges, origins, ["origin"])


def _run_page_rank_pass(
    nodes: DataFrame, transitions: DataFrame, node_count: int, even: float, blend: float
) -> DataFrame:
    """Run ``STEPS_PER_PASS`` PageRank iterations and return the updated nodes.

    The pass starts from a ``blend`` of the last two scores. In each iteration, a node receives the
    uniform term ``even`` plus the contributions of its incoming edges. The result includes the
    score delta (``move``) and the previous pass's score and delta.
    """
    initial_score = (1 - blend) * col("score") + blend * col("last_score")
    nodes = nodes.withColumns(
        {
            "last_score": col("score"),
            "last_move": col("move"),
            "score": initial_score,
            "start": initial_score,
        }
    )
    base_scores = nodes.withColumn("score", lit(even))
    passthrough_aggs = [
        F.max(name).alias(name)
        for name in base_scores.drop("node", "score", "move").columns
    ]
    for _ in range(STEPS_PER_PASS):
        scored_edges = _join_origin_nodes(transitions, nodes, node_count, "score")
        contributions = scored_edges.selectExpr(
            "dest AS node", "share * score AS score"
        )
        nodes = (
            base_scores.unionByName(contributions, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.sum("score").alias("score"), *passthrough_aggs)
        )
    return nodes.withColumn("move", col("score") - col("start")).drop("start")


def page_rank(edges: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Return ``node, weight_out, weight_in, score`` for distinct ``origin, dest, weight`` edges.

    Teleport and dangling-node mass is redistributed uniformly. That term is recomputed after each
    checkpointed pass, and passes repeat until the scores converge. While the residual keeps
    decreasing, each pass starts from the blend of scores that minimizes it (Anderson acceleration).
    """
    edges = materialize(edges)
    mass_aggs = {
        "mass": F.sum("score"),
        "stuck": expr("sum(if(weight_out = 0, score, 0D))"),
    }
    nodes, metrics = store_with(
        edges.selectExpr(
            "stack(2, origin, weight, 0L, dest, 0L, weight) AS (node, sent, received)"
        )
        .groupBy("node")
        .agg(F.sum("sent").alias("weight_out"), F.sum("received").alias("weight_in"))
        .selectExpr("*", "1D AS score", "1D AS last_score", "0D AS move"),
        nodes=count("*"),
        **mass_aggs,
    )
    node_count = metrics["nodes"]
    transitions = store(
        _join_origin_nodes(edges, nodes, node_count, "weight_out").select(
            "origin",
            "dest",
            (damping * col("weight") / col("weight_out")).alias("share"),
        )
    )
    converged = node_count == 0
    blend = 0.0
    residual_threshold = math.inf
    residual_diff = col("move") - col("last_move")
    while not converged:
        base_score = (
            (1 - damping) * metrics["mass"] + damping * metrics["stuck"]
        ) / node_count
        nodes, metrics = store_with(
            _run_page_rank_pass(nodes, transitions, node_count, base_score, blend),
            change=expr("sum(abs(move))"),
            blend=try_divide(
                F.sum(col("move") * residual_diff), F.sum(residual_diff * residual_diff)
            ),
            **mass_aggs,
        )
        converged = metrics["change"] < TOLERANCE * metrics["mass"]
        blend = (
            metrics["blend"]
            if metrics["change"] < residual_threshold < math.inf
            else 0.0
        )
        residual_threshold = min(residual_threshold, damping * metrics["change"])
    normalized_score = try_divide("score", lit(metrics["mass"])).alias("score")
    return nodes.select("node", "weight_out", "weight_in", normalized_score)
