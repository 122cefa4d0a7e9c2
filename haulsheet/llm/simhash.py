"""Detect and remove near-duplicate documents using SimHash (Charikar, 2002)."""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, nvl, struct, to_json, xxhash64

from haulsheet.llm.batches import map_text_bytes, shingle_hashes
from haulsheet.llm.components import connected_components
from haulsheet.llm.corpus import join_on_row_key, row_key
from haulsheet.llm.hamming import BITS, find_hamming_links
from haulsheet.operators.skew import first_per_key, lookup_join
from haulsheet.sources.workspace import store, store_with

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_VOTE_BATCH_SIZE = 50_000


def _simhash(width: int, text: bytes) -> int:
    hashes = shingle_hashes(text.lower().split(), width)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint of the bits set in over half of the text's word shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count
    each time. Null text and text without words have a fingerprint of zero.
    """
    return map_text_bytes(lambda: partial(_simhash, shingle_words), text, "long")


def _cluster_by_fingerprint(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``row, fingerprint, keeper``. Fingerprints are deduplicated before the search."""
    rows = store(
        documents.select(
            row_key(documents).alias("row"),
            simhash(col("text"), shingle_words).alias("fingerprint"),
        )
    )
    fingerprints = store(rows.groupBy("fingerprint").agg(F.min("row").alias("first")))
    components = connected_components(
        find_hamming_links(fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    clustered = store(
        fingerprints.join(components, "fingerprint", "left").withColumn(
            "root", nvl("root", "fingerprint")
        )
    )
    canonical_rows = clustered.groupBy("root").agg(F.min("first").alias("keeper"))
    return lookup_join(
        rows, lookup_join(clustered, canonical_rows, ["root"]), ["fingerprint"]
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the lowest id in the connected component, or null if the component contains
    a null id. Null and empty texts are treated as duplicates of each other.
    """
    return _cluster_by_fingerprint(documents, shingle_words, max_distance).selectExpr(
        "row.id AS doc_id", "fingerprint", "keeper.id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest id in each of the ``near_duplicate_groups``.

    If that row occurs more than once, only one occurrence is kept.
    """
    canonical_rows = _cluster_by_fingerprint(
        documents, shingle_words, max_distance
    ).filter("row = keeper")
    canonical_keys, duplicate_stats = store_with(
        canonical_rows.groupBy("row").count(), rows=expr("count_if(count > 1)")
    )
    canonical_docs = join_on_row_key(documents, canonical_keys, "semi")
    if not duplicate_stats["rows"]:
        return canonical_docs
    keyed = canonical_docs.select(
        row_key(canonical_docs).alias("row"), struct("*").alias("document")
    )
    return first_per_key(keyed, ["row"], [xxhash64(to_json("document"))]).select(
        "document.*"
    )
