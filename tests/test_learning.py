"""Tests for model performance on held-out data, reproducibility and data leakage."""

import hashlib
from itertools import product
from statistics import mean, median

import pytest

from haulsheet.jobs import learn
from haulsheet.learning import headers, layouts, risk, senders
from haulsheet.plans import catalog
from haulsheet.plans.inputs import stored, truth
from haulsheet.sources.tables import dataset_table
from tests.samples import CONFIRMATION, RECORD
from tests.support import (
    data_dir,
    create_df,
    read_rows,
    texts,
    collect_sorted_tuples,
    write_dataset,
)

LARGE_DATA_DIR = data_dir("sf0.1")


def is_held_out(key):
    return hashlib.sha256(key.encode()).hexdigest()[0] in "0123"


def normalize_text(value):
    return (value or "").strip().lower()


@pytest.fixture(scope="module")
def documents():
    return {
        row["source_file"]: row["text"]
        for row in read_rows(LARGE_DATA_DIR, "load_texts")
    }


@pytest.fixture(scope="module")
def keyed():
    rows = sorted(
        read_rows(LARGE_DATA_DIR, "keyed_loads"), key=lambda row: row["truth_id"]
    )
    return {normalize_text(row["source_file"]): row for row in rows}


def test_source_model_retains_full_vocabulary(spark):
    words = ["".join(letters) for letters in product("abcdefg", repeat=3)]
    model = senders.train(texts(spark, " ".join(words)))
    assert collect_sorted_tuples(model, "word") == [(word,) for word in ["", *words]]


def test_out_of_vocabulary_words_fall_back_to_most_frequent_source(spark):
    examples = [{"source": s, "text": f"{s} freight"} for s in ("ACME", "ACME", "BOLT")]
    model = senders.train(create_df(spark, "load_texts", examples * 3))
    predictions_df = senders.predict(
        texts(spark, "bolt freight", "unheard", "42"), model
    )
    assert collect_sorted_tuples(predictions_df, "predicted_source") == [
        ("BOLT",),
        ("ACME",),
        ("ACME",),
    ]
    assert collect_sorted_tuples(
        senders.predict(texts(spark, "x"), model.limit(0)), "confidence"
    ) == [(None,)]


def test_rare_layouts_form_separate_groups(spark):
    templates = (
        "Auftrag: {0}\nLadestelle: {0}\nFrachtpreisabrede: {0}",
        "|orden|{0}\n|carga|{0}",
    )
    rare_documents = [
        {"source_file": f"rare{layout_id}/{n}", "text": template.format(n)}
        for layout_id, template in enumerate(templates)
        for n in range(16)
    ]
    documents_df = dataset_table(spark, LARGE_DATA_DIR, "load_texts").union(
        create_df(spark, "load_texts", rare_documents)
    )
    groups_df = layouts.group_by_layout(documents_df).filter("source_file LIKE 'rare%'")
    assert set(collect_sorted_tuples(groups_df, "group_size", "example_file")) == {
        (16, "rare0/0"),
        (16, "rare1/0"),
    }


def test_header_model_is_language_independent(spark):
    train_ids = [name for name in map(str, range(12)) if not is_held_out(name)]
    examples = [
        {"source_file": n, "text": f"Tor 9 Auftrag A{n} Betrag 1,20{n[0]}"}
        for n in train_ids
    ]
    labels = [
        {
            "source_file": n,
            "loadconfirmationnumber": f"a{n} ",
            "totalcarrierpay": f"120{n[0]}.00",
        }
        for n in train_ids
    ]
    model = headers.train(
        create_df(spark, "load_texts", examples),
        create_df(spark, "keyed_loads", labels),
    )
    test_df = texts(spark, "Betrag: 7,000.50, Tor 3, Auftrag: Zz-1.", "Tor 3", None)
    predictions_df = headers.predict(test_df, model)
    assert collect_sorted_tuples(predictions_df, *predictions_df.columns[1:]) == [
        ("Zz-1", "7000.50"),
        (None, None),
        (None, None),
    ]


def test_review_risk_model_meets_auc_threshold(spark, tmp_path, keyed):
    loads_df = stored(spark, LARGE_DATA_DIR)
    scored_df = learn.predict_review_risk(
        loads_df, truth(spark, LARGE_DATA_DIR), str(tmp_path / "v1")
    )
    rows_by_file = {row.source_file: row for row in scored_df.collect()}
    for record in read_rows(LARGE_DATA_DIR, "stored_loads"):
        label = keyed.get(normalize_text(record["source_file"]))
        has_mismatch = label and any(
            normalize_text(label[f]) != normalize_text(record[f])
            for f in label
            if f in record
        )
        assert rows_by_file[record["source_file"]].faulty == has_mismatch
    test_rows = [row for row in rows_by_file.values() if row.split == "test"]
    positive_scores, negative_scores = (
        [row.risk for row in test_rows if row.faulty == is_faulty]
        for is_faulty in (True, False)
    )
    auc = mean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert auc >= 0.78 and risk.area_under_roc(scored_df) == pytest.approx(auc)
    rescored_df = learn.score("risk", str(tmp_path), loads_df)
    assert collect_sorted_tuples(rescored_df) == collect_sorted_tuples(
        scored_df, "source_file", "risk"
    )


@pytest.mark.parametrize(
    "folder", [data_dir("sf0.01"), LARGE_DATA_DIR], ids=["medium", "large"]
)
def test_load_pay_model_outperforms_median_baseline(spark, tmp_path, folder):
    input_dfs = stored(spark, folder), dataset_table(spark, folder, "zip_places")
    rows = collect_sorted_tuples(
        learn.predict_load_pay(*input_dfs, str(tmp_path / "model"))
    )
    for key, split, pay, predicted in rows:
        assert split == (
            ("test" if is_held_out(key) else "train") if pay else "unpriced"
        )
        assert 0 < predicted < 1e6
    median_pay = median(float(pay) for _, split, pay, _ in rows if split == "train")
    test_pairs = [
        (float(pay), predicted) for _, split, pay, predicted in rows if split == "test"
    ]
    baseline_error = median(abs(pay - median_pay) for pay, _ in test_pairs)
    assert (
        median(abs(pay - predicted) for pay, predicted in test_pairs)
        <= 0.35 * baseline_error
    )
    assert (
        collect_sorted_tuples(learn.score("pay", str(tmp_path / "model"), *input_dfs))
        == rows
    )


@pytest.fixture(scope="module")
def one_of_each(tmp_path_factory):
    record = {name.lower(): value for name, value in RECORD.items()} | {
        "source_file": "a"
    }
    assert not is_held_out("a") and not is_held_out("1")
    return write_dataset(
        tmp_path_factory.mktemp("one"),
        load_texts=[{"source_file": "a", "text": CONFIRMATION}],
        stored_loads=[record | {"loadconfirmationnumber": "1"}],
        keyed_loads=[record],
    )


@pytest.mark.parametrize("tables", ["awkward", "single"])
@pytest.mark.parametrize("name", [name for name in catalog() if "learn" in name])
def test_training_handles_edge_case_and_single_row_datasets(
    spark, awkward, one_of_each, side_by_side, name, tables
):
    def run_plan(name, tables):
        return catalog()[name](
            spark, awkward if tables == "awkward" else one_of_each
        ).collect()

    for row in side_by_side(run_plan):
        assert all(0 < value <= 1e16 for value in row if isinstance(value, float))
        assert all(
            0 < row[column] < 1 for column in ("risk", "confidence") if column in row
        )
