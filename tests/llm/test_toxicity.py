import zlib
from collections import Counter
from itertools import product

import pytest

from haulsheet.llm import queries
from haulsheet.llm.toxicity import KneserNey, drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    prose,
)
from tests.support import data_dir, get_executed_plan, read_rows


def generate_toxic_text(seed: int) -> str:
    """Prose with insults of one family, which are made up for the test."""
    return f"{prose(seed)} zwork{seed}, Zworky{seed}! zworkish"


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (n, generate_toxic_text(n) if n % 4 == 0 else prose(n)) for n in range(100, 220)
    ]
    labels = [(n, int(n % 4 == 0)) for n, _ in texts] + [
        (100, 0),
        (101, None),
        (None, 1),
        (1, 0),
    ]
    corpus_df = documents(spark, texts + EDGE_CASE_ROWS, clashing=True)
    return fit_toxicity(corpus_df, create_labels_df(spark, labels), max_examples=60)


def test_classifies_held_out_documents_accurately(spark):
    dataset_dir = data_dir("sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(dataset_dir, "labels")}
    rows = queries.toxicity_scores(spark, dataset_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    ), confusion_matrix
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0], confusion_matrix


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    dataset_dir = data_dir("sf0.001")
    queries.read_corpus_table(spark, dataset_dir).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels_df = queries.read_corpus_table(spark, dataset_dir, "labels")
    flipped_label = labels_df.toxic.bitwiseXOR(queries.held_out().cast("int"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    baseline_df, flipped_df = (
        queries.toxicity_scores(spark, str(path)) for path in (dataset_dir, tmp_path)
    )
    assert collect_by_doc_id(baseline_df, "score") == collect_by_doc_id(
        flipped_df, "score"
    )


def test_both_models_yield_valid_distributions_in_every_context(model):
    assert b"zwork" in model.stems
    for language_model, context in product((model.toxic, model.ordinary), model.stems):
        probabilities = [
            language_model.probability(context, stem) for stem in model.stems
        ]
        assert min(probabilities) > 0 and sum(probabilities) == pytest.approx(1)


def test_discounted_mass_is_redistributed_by_continuation_probability():
    language_model = KneserNey(
        {(b"a", b"a"): 3, (b"a", b"b"): 1}, {b"a": 0.5, b"b": 0.3, b"c": 0.2}
    )
    probabilities = [
        language_model.probability(b"a", stem) for stem in (b"a", b"b", b"c")
    ]
    assert probabilities == pytest.approx(
        [(2.25 + 0.75) / 4, (0.25 + 0.45) / 4, 0.3 / 4]
    )
    assert language_model.probability(b"c", b"b") == 0.3


def test_detects_unseen_words_with_known_toxic_stem(spark, model):
    texts = [prose(1), f"{prose(2)} ZWORKING zworked zworks"]
    scores = collect_by_doc_id(score_toxicity(documents(spark, texts), model), "score")
    assert scores[0] < 0.1 and scores[1] > 0.5


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    corpus_df = documents(
        spark, [*EDGE_CASE_ROWS, (30, generate_toxic_text(30))], clashing=True
    ).checkpoint()
    assert all(0 < row.score < 1 for row in score_toxicity(corpus_df, model).collect())
    non_toxic_df = drop_toxic(corpus_df, model)
    assert "Exchange" not in get_executed_plan(non_toxic_df)
    assert Counter(map(tuple, non_toxic_df.collect())) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)]])
def test_drops_no_documents_when_a_training_class_is_missing(spark, labels):
    corpus_df = documents(spark, [generate_toxic_text(0), prose(1)])
    degenerate_model = fit_toxicity(corpus_df, create_labels_df(spark, labels))
    assert drop_toxic(corpus_df, degenerate_model).count() == 2
    assert score_toxicity(documents(spark, []), degenerate_model).isEmpty()
