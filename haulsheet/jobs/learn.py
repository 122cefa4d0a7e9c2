"""Model training and scoring jobs.

A training job saves its model to a new folder, generates predictions and logs held-out metrics.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame

from haulsheet.functions.text import is_filled
from haulsheet.jobs.reporting import log
from haulsheet.learning import headers, pricing, risk, senders, wrappers
from haulsheet.learning.labels import is_held_out
from haulsheet.sources.tables import current_version, write_new
from haulsheet.sources.workspace import materialize

# Prediction function for each document model. These models are stored as tables.
_DOCUMENT_MODELS = {
    "source": senders.predict,
    "header": headers.predict,
    "templates": wrappers.predict,
}
MODEL_KINDS = (*_DOCUMENT_MODELS, "risk", "pay")


def predict_document_source(documents: DataFrame, model_folder: str) -> DataFrame:
    """Train the source classifier and score the held-out documents.

    Returns ``source_file, source, predicted_source, confidence``.
    """
    texts = documents.filter(is_filled("text")).select("source_file", "source", "text")
    model = write_new(
        senders.train(texts.filter(~is_held_out("source_file"))), model_folder
    )
    predictions = materialize(
        senders.predict(texts.filter(is_held_out("source_file")), model)
    )
    log.info(
        "Saved %s; held-out accuracy: %s", model_folder, senders.accuracy(predictions)
    )
    return predictions


def predict_header_fields(
    documents: DataFrame, truth: DataFrame, model_folder: str
) -> DataFrame:
    """Train the header model and score all documents.

    Returns ``source_file, split, predicted_number, predicted_pay``.
    """
    model = write_new(headers.train(documents, truth), model_folder)
    labelled = materialize(
        headers.with_labels(headers.predict(documents, model), truth)
    )
    log.info("Saved %s; test accuracy: %s", model_folder, headers.accuracy(labelled))
    return labelled.select("source_file", "split", "predicted_number", "predicted_pay")


def evaluate_templates(
    documents: DataFrame, truth: DataFrame, model_folder: str
) -> DataFrame:
    """Learn extraction patterns and return each with its section's correct held-out value count."""
    examples = materialize(wrappers.keyed_documents(documents, truth))
    templates = write_new(
        wrappers.train(examples.filter("split = 'train'")), model_folder
    )
    test_metrics = wrappers.accuracy(examples.filter("split = 'test'"), templates)
    log.info("Saved %s", model_folder)
    return templates.join(test_metrics, ["source", "section"], "left").fillna(0)


def predict_review_risk(
    loads: DataFrame, truth: DataFrame, model_folder: str
) -> DataFrame:
    """Train the risk model and return ``source_file, split, faulty, risk`` per distinct record."""
    labelled = materialize(risk.labelled_records(loads, truth))
    model = risk.train(labelled)
    model.save(model_folder)
    scored = risk.predict(labelled, model)
    log.info(
        "Saved %s; test area under ROC: %s", model_folder, risk.area_under_roc(scored)
    )
    return scored


def predict_load_pay(
    loads: DataFrame, zip_places: DataFrame, model_folder: str
) -> DataFrame:
    """Train the pay model and return ``load_key, split, pay, predicted_pay`` per current load."""
    routes = materialize(pricing.build_route_features(loads, zip_places))
    model = pricing.train(routes)
    predictions = pricing.predict(routes, model)
    if model is not None:
        model.save(model_folder)
        errors = pricing.median_errors(predictions)
        log.info("Saved %s; median absolute test error: %s", model_folder, errors)
    return predictions


def score(
    kind: str, model_folder: str, df: DataFrame, zip_places: DataFrame | None = None
) -> DataFrame:
    """Score ``df`` with the latest saved model of the given kind, one of ``MODEL_KINDS``.

    The risk and pay models take loads, and the pay model also requires ``zip_places``. The other
    models take documents.
    """
    folder = current_version(df.sparkSession, model_folder)
    if kind == "risk":
        return risk.predict(
            risk.with_fault_indicators(df), LogisticRegressionModel.load(folder)
        )
    if kind == "pay":
        if zip_places is None:
            raise ValueError("The pay model needs the table of ZIP codes")
        return pricing.predict(
            pricing.build_route_features(df, zip_places), PipelineModel.load(folder)
        )
    documents = df.select("source_file", "source", "text")
    return _DOCUMENT_MODELS[kind](documents, df.sparkSession.read.parquet(folder))
