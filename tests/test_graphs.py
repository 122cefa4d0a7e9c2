"""Tests for graph and similarity operators against brute force, partitioned as on a cluster."""

import random
import re
from itertools import combinations

import duckdb
import numpy as np
import pytest

from haulsheet.operators import graphs
from haulsheet.operators.graphs import connected_components, page_rank
from haulsheet.operators.similarity import similar_names
from haulsheet.plans.freight import freight_hub_rank
from tests.support import (
    run_reference_sql,
    data_dir,
    get_executed_plan,
    collect_sorted_tuples,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_connected_components_on_chain_star_and_random_graphs(spark, configured):
    rng = random.Random(1)
    chain = [f"c{n}" for n in rng.sample(range(1500), 1500)]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", f"h{n}") for n in range(1000)),
        *((f"t{rng.randrange(400)}", f"t{rng.randrange(400)}") for _ in range(250)),
        *[("é", "z"), ("z", "é"), ("loop", "loop")],
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        larger |= smaller
        component_by_node.update(dict.fromkeys(smaller, larger))
    with configured(NO_COALESCE_CONF):
        components_df = connected_components(spark.createDataFrame(edges))
    roots = {node: min(component) for node, component in component_by_node.items()}
    assert collect_sorted_tuples(components_df) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )
    # A size estimate that grew with every iteration would stall query planning for longer chains.
    assert (
        components_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 1 << 20
    )


def compute_exact_pagerank(edges):
    nodes = sorted({node for origin, dest, _ in edges for node in (origin, dest)})
    node_index = {node: n for n, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for origin, dest, weight in edges:
        adjacency[node_index[dest], node_index[origin]] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_page_rank_matches_exact_solution(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(graphs, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(1)
    pairs = {
        (str(rng.randrange(25)), str(rng.choice([0, rng.randrange(30)])))
        for _ in range(500)
    }
    edges = [(*pair, rng.randint(1, 9)) for pair in sorted(pairs)]
    edges_df = spark.createDataFrame(edges, "origin string, dest string, weight bigint")
    scores = dict(collect_sorted_tuples(page_rank(edges_df), "node", "score"))
    assert scores == pytest.approx(compute_exact_pagerank(edges), rel=1e-9)


def test_page_rank_iteration_avoids_python_udfs_and_single_partition(spark):
    nodes_df = spark.range(9).selectExpr(
        "id node", "1D score", "1D last_score", "0D move"
    )
    transitions_df = spark.range(9).selectExpr(
        "id AS origin", "id % 3 AS dest", "0.85D AS share"
    )
    plan = get_executed_plan(
        graphs._run_page_rank_pass(
            nodes_df, transitions_df, node_count=9, even=0.1, blend=0
        )
    )
    assert not re.search("Python|Arrow|SinglePartition", plan)


def test_page_rank_on_star_graph_with_dangling_nodes(spark):
    edges = [("hub", str(n), 1 + n) for n in range(300)]
    edges_df = spark.createDataFrame(edges, "origin string, dest string, weight bigint")
    scores = dict(collect_sorted_tuples(page_rank(edges_df), "node", "score"))
    assert scores == pytest.approx(compute_exact_pagerank(edges), rel=1e-9)


def test_hub_rank_on_sample_loads(spark):
    loads = run_reference_sql("current_loads", data_dir("sf0.01")).to_pylist()
    edges = list(
        filter(all, ((load["origin_zip"], load["dest_zip"], 1) for load in loads))
    )
    hubs = freight_hub_rank(spark, data_dir("sf0.01")).collect()
    assert {hub.zipcode: hub.score for hub in hubs} == pytest.approx(
        compute_exact_pagerank(edges), rel=1e-9
    )
    for hub in hubs:
        assert hub[1:3] == tuple(
            sum(edge[end] == hub.zipcode for edge in edges) for end in (0, 1)
        )


@pytest.mark.parametrize("small_bucket", [2, 1000])
def test_similar_names_finds_all_pairs_within_edit_distance(spark, small_bucket):
    rng = random.Random(1)
    names = {f"WAREHOUSENUMBER{rng.randrange(10_000):04}" for _ in range(60)}
    for length in (8, 9, 11, 14, 23, 300):
        base = rng.choices("ABC", k=length)
        for _ in range(40):
            letters = list(base)
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(letters) + 1)
                letters[pos : pos + rng.randrange(2)] = rng.choices(
                    "ABC", k=rng.randrange(2)
                )
            names.add("".join(letters))
    pairs = list(combinations(sorted(name for name in names if len(name) >= 8), 2))
    expected = duckdb.connect().execute(
        "SELECT a, b FROM (SELECT unnest(?) AS a, unnest(?) AS b) WHERE levenshtein(a, b) <= 2",
        [list(side) for side in zip(*pairs)],
    )
    rows = [("here", name) for name in names] + [("elsewhere", max(names))]
    matches_df = similar_names(
        spark.createDataFrame(rows, ["scope", "name"]), 8, small_bucket
    )
    assert {
        (scope, *sorted(pair)) for scope, *pair in matches_df.distinct().collect()
    } == {("here", *pair) for pair in expected.fetchall()}
