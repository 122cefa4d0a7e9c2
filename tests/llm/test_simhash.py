import random
import re
from collections import Counter

import pytest
from xxhash import xxh64

from haulsheet.llm import queries
from haulsheet.llm.hamming import find_hamming_links
from haulsheet.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    find_components_brute_force,
    find_connected_components,
    documents,
)
from tests.support import data_dir, read_rows


def compute_reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [
        f"{xxh64(shingle.encode(), seed=42).intdigest():064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * votes.count("1") > len(hash_bits)] for votes in zip(*hash_bits)
        ),
        2,
    )


def test_sample_documents_and_near_duplicates_match_brute_force(spark, tmp_path):
    texts = {
        row["doc_id"]: row["text"] for row in read_rows(data_dir("sf0.01"), "documents")
    }
    texts |= {-doc_id: f"{texts[doc_id]} and more" for doc_id in range(1, 200)}
    dataset_dir = str(tmp_path)
    documents(spark, texts.items()).write.parquet(f"{dataset_dir}/documents.parquet")
    fingerprints = {
        doc_id: compute_reference_simhash(text) for doc_id, text in texts.items()
    }
    groups = find_components_brute_force(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    assert len(set(groups.values())) < len(set(fingerprints.values()))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in fingerprints
    ]
    assert sorted(queries.simhash_groups(spark, dataset_dir).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("max_distance", "leaves_per_pair"),
    [(3, 10_000), (3, 40), (6, 10_000), (0, 10_000)],
)
def test_trie_join_components_match_brute_force(spark, max_distance, leaves_per_pair):
    rng, fingerprints = random.Random(2), set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]:
        for _ in range(200):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 5)))
            )
    for distance in [*range(9)] * 20:
        value = rng.getrandbits(64)
        fingerprints |= {
            value,
            value ^ sum(1 << bit for bit in rng.sample(range(64), distance)),
        }
    signed_fingerprints = [value - (value >> 63 << 64) for value in fingerprints]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_fingerprints], "fingerprint long"
    )
    edges = find_hamming_links(fingerprints_df, max_distance, leaves_per_pair).collect()
    assert find_connected_components(
        signed_fingerprints, edges
    ) == find_components_brute_force(
        signed_fingerprints, lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_distance
    )


def test_dense_cluster_yields_spanning_trees_instead_of_all_pairs(spark):
    fingerprints_df = spark.range(2**12).toDF("fingerprint")
    edges = find_hamming_links(fingerprints_df, 3).collect()
    assert len(edges) < 4 * 2**12
    assert set(find_connected_components(range(2**12), edges).values()) == {0}


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    corpus_df = documents(spark, EDGE_CASE_ROWS, clashing=True)
    groups = near_duplicate_groups(corpus_df).collect()
    assert Counter(
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in groups
    ) == Counter(
        (
            doc_id,
            compute_reference_simhash(text),
            doc_id if text and text.strip() else None,
        )
        for doc_id, text in EDGE_CASE_ROWS
    )
    expected_rows = {
        (doc_id, text) for doc_id, text in EDGE_CASE_ROWS if doc_id not in (1, 2, 3)
    }
    result = drop_near_duplicates(corpus_df).collect()
    assert Counter(map(tuple, result)) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in expected_rows
    )


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
