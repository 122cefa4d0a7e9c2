"""Synthetic text, edge-case rows and brute-force reference implementations for the corpus tests."""

import random
import re
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations, product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_executed_plan

COMMON_WORDS = (
    "the of and to a in is that it for was on with as be by are this at from".split()
)
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()
RARE_WORDS = ["".join(parts) for parts in product(_SYLLABLES, repeat=4)]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """row document record key size range rank count found dropped words lines fingerprint
    digest id form score likelihoods spans names item hash _word _bits kept keeper""".split()


def prose(seed: int, words: int = 120, line_words: int = 30) -> str:
    """Generate synthetic sentences. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, len(COMMON_WORDS) + 1)]
    sampled_words = [
        rng.choices(COMMON_WORDS, weights)[0] if i % 3 == 0 else rng.choice(RARE_WORDS)
        for i in range(words)
    ]
    lines = (
        " ".join(sampled_words[i : i + line_words]) for i in range(0, words, line_words)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\n"),
    (4, "one"),
    (5, prose(5)),
    (5, prose(5)),
    (6, prose(6)),
    (6, prose(7)),
    (None, prose(8)),
    (None, None),
    (-9, "Ünïcödé 汉字 🙂 \x00 İ ß\r\nnext"),
    (10, prose(10, 60_000)),
    (11, "x" * 100_000),
]


def documents(spark: SparkSession, rows: Iterable, clashing: bool = False) -> DataFrame:
    """Create a documents DataFrame from texts (assigned IDs from 0) or (doc_id, text) pairs."""
    pairs = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    ids, texts = zip(*pairs) if pairs else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    df = spark.createDataFrame(table).repartition(3)
    return (
        df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})
        if clashing
        else df
    )


def collect_by_doc_id(df: DataFrame, column: str) -> dict:
    return dict(df.select("doc_id", column).collect())


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def find_components_brute_force(nodes: Iterable[Hashable], has_edge: Callable) -> dict:
    nodes = list(nodes)
    return find_connected_components(
        nodes, (pair for pair in combinations(nodes, 2) if has_edge(*pair))
    )


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", get_executed_plan(df)
    )
