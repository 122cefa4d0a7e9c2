"""Text classifier that predicts which broker sent a document.

The model is a decision list (Yarowsky, 1994): each word maps to the source that uses it most, and
a document's highest-confidence word determines the prediction. Brokers share most of their
vocabulary and differ in a few names, a signal that summing over all words would dilute. Training
only counts words, so it is exact and deterministic, and the model is a human-readable word table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat,
    explode,
    expr,
    lit,
    lower,
    split,
    struct,
)

from haulsheet.operators.skew import broadcast_if_small, lookup_join


def _explode_distinct_words() -> Column:
    """Explode ``text`` into distinct words, always including ``''``, which encodes the prior."""
    padded_text = concat(lit(" "), lower("text"))
    return explode(array_distinct(split(padded_text, r"\P{L}+"))).alias("word")


def train(documents: DataFrame) -> DataFrame:
    """Fit on ``source, text`` and return the model as ``word, predicted_source, confidence``."""
    return (
        documents.select("source", _explode_distinct_words())
        .groupBy("word", "source")
        .count()
        .groupBy("word")
        .agg(
            expr("min_by(source, struct(-count, source)) AS predicted_source"),
            expr("max(count) / (sum(count) + 1) AS confidence"),
        )
    )


def predict(documents: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_source`` and ``confidence`` to each document and drop ``text``."""
    passthrough_cols = documents.drop("text").columns
    return (
        lookup_join(
            documents.select(*passthrough_cols, _explode_distinct_words()),
            broadcast_if_small(model),
            ["word"],
        )
        .filter("confidence IS NOT NULL OR word = ''")
        .groupBy(*passthrough_cols)
        .agg(F.max(struct("confidence", "predicted_source")).alias("surest"))
        .select(*passthrough_cols, "surest.predicted_source", "surest.confidence")
    )


def accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of predictions that match the true ``source``."""
    return predictions.agg(expr("avg(int(source <=> predicted_source))")).first()[0]
