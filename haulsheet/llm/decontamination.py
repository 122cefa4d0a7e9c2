"""Detect benchmark items in documents using size-partitioned MinHash and exact containment.

An item's *containment* is the fraction of its distinct word shingles that appear in a document. A
short item inside a long document has near-zero Jaccard similarity with it, so no single signature
length suits all sizes. As in LSH Ensemble (Zhu et al., 2016), documents are therefore partitioned
by size, and each partition's upper bound determines the signature length for a given item size.
Signatures are bottom-k MinHashes: the k smallest shingle hashes of a document.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    row_number,
    size,
    struct,
)

from haulsheet.llm.batches import map_text_bytes, shingle_hashes, normalize_words
from haulsheet.llm.corpus import join_on_row_key, row_key
from haulsheet.operators import skew
from haulsheet.operators.skew import BLOOM_BIT_SHIFTS, BLOOM_WORD_SHIFT, BLOOM_WORDS
from haulsheet.sources.workspace import store, store_with

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
FALSE_NEGATIVE_RATE = 1e-6

# Shingles shared by more items than this are template text, such as "which of the following is".
TEMPLATE_ITEMS = 8


def _shingle_set(width: int, text: bytes) -> np.ndarray:
    hashes = np.sort(
        shingle_hashes(normalize_words(text).split(), width).view(np.int64)
    )
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def shingle_set(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """Return the sorted, distinct word shingle hashes of a text, ignoring case and punctuation."""
    return map_text_bytes(lambda: partial(_shingle_set, width), text, "array<long>")


def _signature(width: int, share: float, known: np.ndarray, text: bytes) -> list[tuple]:
    """Return the document's signature hashes that pass the benchmark Bloom filter ``known``.

    Each hash is paired with its ``depth``: its rank divided by the size partition's upper bound.
    """
    hashes = _shingle_set(width, text)
    upper_bound = 2 ** (math.ceil(4 * math.log2(max(len(hashes), 1))) / 4)
    bottom_k = hashes[: math.ceil(share * upper_bound)]
    bloom_words = known[bottom_k >> BLOOM_WORD_SHIFT & BLOOM_WORDS - 1]
    ranks = np.flatnonzero(bloom_words)
    for shift in BLOOM_BIT_SHIFTS:
        ranks = ranks[bloom_words[ranks] >> (bottom_k[ranks] >> shift & 63) & 1 == 1]
    return list(zip(bottom_k[ranks].tolist(), (ranks / upper_bound).tolist()))


def _build_probes(items: DataFrame, miss_chance: float) -> DataFrame:
    """Return ``item, hash, share``: the shingles to probe for and the signature depth to search.

    A matching document contains at least ``needed`` of the item's shingles. Up to ``needed - 1``
    template shingles are skipped, as they would pair every item with every document containing
    them. ``witnesses`` counts the remaining guaranteed matches, and ``share`` is chosen so that a
    signature misses all of them with probability at most ``miss_chance``.
    """
    shingles = items.select("item", "needed", explode("shingles").alias("hash"))
    shingle_counts = shingles.groupBy("hash").agg(count("*").alias("items"))
    item_window = Window.partitionBy("item")
    rank = row_number().over(item_window.orderBy(desc("items"), "hash"))
    return (
        skew.lookup_join(shingles, shingle_counts, ["hash"])
        .withColumn("skipped", (col("items") > TEMPLATE_ITEMS) & (rank < col("needed")))
        .withColumn("witnesses", col("needed") - count_if("skipped").over(item_window))
        .filter("NOT skipped")
        .select(
            "item", "hash", (1 - miss_chance ** (1 / col("witnesses"))).alias("share")
        )
    )


def _find_candidates(
    texts: DataFrame, items: DataFrame, width: int, miss_chance: float
) -> DataFrame:
    """Return ``row, item`` pairs where the document's signature contains a shingle of the item."""
    probes, metrics = store_with(
        _build_probes(items, miss_chance), share=F.max("share")
    )
    bloom_table = skew.bloom_filter(probes, col("hash")).toArrow()
    bloom_words = np.zeros(BLOOM_WORDS, np.int64)
    bloom_words[bloom_table["_word"].to_numpy()] = bloom_table["_bits"].to_numpy()
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(bloom_words)
    signature = map_text_bytes(
        lambda: partial(
            _signature, width, metrics["share"] or 0, bloom_broadcast.value
        ),
        col("text"),
        "array<struct<hash: long, depth: double>>",
    )
    return (
        texts.select("row", inline(signature))
        .join(probes, "hash")
        .filter("depth < share")
        .select("row", "item")
        .distinct()
    )


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
    miss_chance: float = FALSE_NEGATIVE_RATE,
) -> DataFrame:
    """Return ``row, item_id, containment`` for each ``benchmark`` item found in each document.

    Every candidate pair is verified exactly, and the false negative rate is at most
    ``miss_chance``. Items with no words never match. Items shorter than ``shingle_words`` match
    only documents consisting of exactly those words. The benchmark is joined rather than
    broadcast, so it can be any size.
    """
    items = store(
        benchmark.select(row_key(benchmark, "item_id").alias("item"), "text")
        .distinct()
        .select("item", shingle_set(col("text"), shingle_words).alias("shingles"))
        .withColumn(
            "needed", expr(f"greatest(ceil({min_containment} * size(shingles)), 1)")
        )
        .withColumn("needed", col("needed").cast("int"))
    )
    texts = documents.select(row_key(documents).alias("row"), "text")
    candidates = store(_find_candidates(texts, items, shingle_words, miss_chance))
    candidate_shingles = skew.bloom_prefilter(texts, candidates, ["row"]).select(
        "row", shingle_set(col("text"), shingle_words).alias("held")
    )
    return (
        candidates.join(items, "item")
        .join(candidate_shingles, "row")
        .withColumn("shared", size(array_intersect("held", "shingles")))
        .filter("shared >= needed")
        .groupBy("row", col("item.id").alias("item_id"))
        .agg(F.max(col("shared") / size("shingles")).alias("containment"))
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, **match_options: float
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, item_id, containment`` for every row.

    ``item_id`` and ``containment`` describe the best match from ``find_benchmark_matches``, with
    ties broken by lowest item ID. Clean documents, including those with null or empty text, have
    a null ``item_id`` and zero ``containment``.
    """
    best_item_id = F.min(struct(-col("containment"), "item_id")).item_id
    match_summary = (
        find_benchmark_matches(documents, benchmark, **match_options)
        .groupBy("row")
        .agg(
            count("*").alias("items"),
            best_item_id.alias("item_id"),
            F.max("containment").alias("best"),
        )
    )
    row_keys = documents.select(row_key(documents).alias("row"))
    return skew.lookup_join(row_keys, match_summary, ["row"]).selectExpr(
        "row.id AS doc_id",
        "items IS NOT NULL AS contaminated",
        "nvl(items, 0) AS n_items",
        "item_id",
        "nvl(best, 0) AS containment",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **match_options: float
) -> DataFrame:
    """Drop documents for which ``find_benchmark_matches`` returns any match."""
    contaminated_keys = (
        find_benchmark_matches(documents, benchmark, **match_options)
        .select("row")
        .distinct()
    )
    return join_on_row_key(documents, store(contaminated_keys), "anti")
