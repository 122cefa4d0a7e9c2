import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from haulsheet.llm import queries
from haulsheet.llm.quality import assess_quality, common_words, jensen_shannon_distance
from tests.llm.support import (
    EDGE_CASE_ROWS,
    RARE_WORDS,
    assert_native_plan,
    collect_by_doc_id,
    documents,
    prose,
)
from tests.support import data_dir, read_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_reference_metrics(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_word_count = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * repeated_word_count > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        base_failed,
    )


def test_sample_documents_match_reference_metrics_and_labels(spark):
    dataset_dir = data_dir("sf0.01")
    result_df = queries.quality_verdicts(spark, dataset_dir)
    assert_native_plan(result_df)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    texts = {row["doc_id"]: row["text"] for row in read_rows(dataset_dir, "documents")}
    assert {doc_id: row[1:7] for doc_id, row in rows_by_id.items()} == {
        doc_id: compute_reference_metrics(text) for doc_id, text in texts.items()
    }
    confusion_matrix = Counter(
        (label["quality"], rows_by_id[label["doc_id"]].kept)
        for label in read_rows(dataset_dir, "labels")
        if not rows_by_id[label["doc_id"]].base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_common_words_are_selected_by_frequency_regardless_of_length(spark):
    texts = [
        "Kuitenkin, esimerkiksi ja",
        "esimerkiksi kuitenkin on",
        "kuitenkin ja esimerkiksi",
    ]
    (row,) = common_words(documents(spark, texts), count=3).collect()
    assert row.vocabulary == ["esimerkiksi", "ja", "kuitenkin"]


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [([1, 1], [5, 5]), ([3, 0], [0, 2]), ([1, 0], [1, 1]), ([0, 0], [1, 1])]
    df = spark.createDataFrame(pairs, "p array<int>, q array<int>")
    distances = [d for (d,) in df.select(jensen_shannon_distance(df.p, df.q)).collect()]
    assert distances == [
        0,
        1,
        pytest.approx(math.sqrt(1.5 - 0.75 * math.log2(3))),
        None,
    ]


def test_rejects_low_quality_documents_that_make_up_a_third_of_the_corpus(spark):
    # Synthetic, deliberately corrupted texts.
    symbol_heavy_texts = [prose(seed).replace(" ", "$$$ ") for seed in range(100, 120)]
    noisy_texts = [*symbol_heavy_texts, prose(200).upper(), " ".join(RARE_WORDS[::150])]
    clean_texts = [prose(seed, 50 + 10 * seed) for seed in range(40)]
    kept_by_id = collect_by_doc_id(
        assess_quality(documents(spark, clean_texts + noisy_texts)), "kept"
    )
    assert [kept_by_id[n] for n in range(len(kept_by_id))] == [True] * len(
        clean_texts
    ) + [False] * len(noisy_texts)


def test_trusted_documents_define_reference_distribution_per_language(spark):
    trusted_df = documents(spark, map(prose, range(20))).withColumn("lang", lit("en"))
    corpus_df = documents(spark, [prose(50), prose(51).upper(), prose(52).upper()])
    corpus_df = corpus_df.withColumn("lang", when(col("doc_id") < 2, "en"))
    rows = sorted(assess_quality(corpus_df, trusted_df).collect())
    assert [row.kept for row in rows] == [True, False, True]
    assert rows[2].character_distance is None


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a a a a"),
        (21, "a b c\na b c\n\n \n \nA b c #|"),
        (22, "a b"),
    ]
    result = assess_quality(documents(spark, rows, clashing=True)).collect()
    assert Counter(row[:7] for row in result) == Counter(
        (doc_id, *compute_reference_metrics(text)) for doc_id, text in rows
    )
    assert all(row.kept is not row.base_failed for row in result)


def test_empty_table(spark):
    assert assess_quality(documents(spark, [])).isEmpty()
