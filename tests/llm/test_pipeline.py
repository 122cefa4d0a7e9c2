from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from haulsheet.llm.tokenization import decode_documents, load_model
from haulsheet.sources.workspace import store
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    prose,
)

BENCHMARK_ITEM = prose(900, 25)
COOKIE_BANNER = "Accept all cookies to go on reading."


def write_corpus_dataset(spark, folder, corpus_df, labels) -> str:
    corpus_df.write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    documents(spark, [BENCHMARK_ITEM]).toDF("item_id", "text").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean_docs = {n: prose(n) for n in range(100, 200)}
    # The toxic terms are synthetic placeholders.
    toxic_docs = {n: f"{prose(n)} zwork zworky zworkish" for n in range(200, 240)}
    injected_docs = {
        300: f"{COOKIE_BANNER}\n{prose(300)}",
        301: f"{prose(301)}\n{COOKIE_BANNER.upper()}",
        302: clean_docs[100],
        303: clean_docs[101].replace("\n", " "),
        304: f"{prose(304, 3000)} {BENCHMARK_ITEM}",
    }
    rows = [*(clean_docs | toxic_docs | injected_docs).items(), *EDGE_CASE_ROWS]
    docs_df = documents(spark, rows, clashing=True).withColumn(
        "n_chars", length("text")
    )
    labels = [(n, int(n in toxic_docs)) for n in range(110, 230)]
    dataset_dir = write_corpus_dataset(spark, tmp_path, docs_df, labels)
    expected_dtypes = docs_df.dtypes
    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_ids = Counter(row.doc_id for row in docs_df.collect())
        docs_df = store(stage(spark, docs_df, dataset_dir))
        removed_ids.append(input_ids - Counter(row.doc_id for row in docs_df.collect()))
        assert docs_df.dtypes == expected_dtypes
    assert removed_ids == list(
        map(Counter, [list(toxic_docs), [302], [303, 1, 2, 3, 5], [304]])
    )
    retained_rows = docs_df.collect()
    assert all(
        row[2:] == (*CONFLICTING_COLUMN_NAMES, row.text and len(row.text))
        for row in retained_rows
    )
    texts = collect_by_doc_id(docs_df, "text")
    assert (
        texts.items()
        >= (clean_docs | {300: injected_docs[300], 301: prose(301)}).items()
    )
    decoded_df = decode_documents(
        corpus_pipeline.tokenize(spark, docs_df, dataset_dir), load_model()
    )
    assert Counter(decoded_df.collect()) == Counter(
        (row.doc_id, row.text or "") for row in retained_rows
    )


def test_line_dedup_stage_removes_all_near_duplicate_lines(spark, tmp_path):
    lines = [prose(size, size, size) for size in (15, 20, 30, 45, 57, 80, 100)]

    def make_near_duplicate(replacement: str, start: int) -> str:
        tokenized_lines = [line.split() for line in lines]
        for n, words in enumerate(tokenized_lines):
            for pos in (start, start + 7)[: 1 + n % 2]:
                words[pos] = f"{replacement}{pos}"
        return "\n".join(map(" ".join, tokenized_lines))

    texts = [
        "\n".join(lines),
        make_near_duplicate("new", 2),
        f"{make_near_duplicate('other', 5)}\n{prose(1)}",
    ]
    stage = dict(corpus_pipeline.STAGES)["line_dedup"]
    deduplicated_df = stage(spark, documents(spark, texts), str(tmp_path))
    assert collect_by_doc_id(deduplicated_df, "text") == {0: texts[0], 2: prose(1)}


@pytest.mark.parametrize(
    "texts", [[], [prose(1), prose(1), BENCHMARK_ITEM]], ids=["empty", "unlabelled"]
)
def test_pipeline_runs_end_to_end(spark, tmp_path, texts):
    tokens_df = corpus_pipeline.run(
        spark, write_corpus_dataset(spark, tmp_path, documents(spark, texts), [])
    )
    assert collect_by_doc_id(tokens_df, "round_trip") == ({0: True} if texts else {})
