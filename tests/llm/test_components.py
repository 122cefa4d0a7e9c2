import random

from haulsheet.llm.components import connected_components
from tests.llm.support import find_connected_components


def test_matches_union_find_on_chains_stars_and_random_edges(spark):
    rng = random.Random(1)
    shuffled_nodes = rng.sample(range(1000, 1040), 40)
    edges = [
        *zip(range(40), range(1, 41)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2500, leaf) for leaf in range(2000, 3000)),
        *((rng.randrange(4000, 4300), rng.randrange(4000, 4300)) for _ in range(150)),
        (7, 6),
        (9000, 9000),
    ]
    roots = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(roots) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_handles_empty_edge_list(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()
