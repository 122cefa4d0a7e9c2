"""Layout-independent extraction model for the load number and carrier pay.

Each token containing a digit is a candidate, and the preceding unigram and bigram are its cues. The
model stores each cue's precision per field against the ground truth. No field labels are hardcoded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    greatest,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    replace,
    struct,
    when,
)

from haulsheet.functions.expressions import pushdown_barrier
from haulsheet.functions.text import folded
from haulsheet.learning.labels import with_truth
from haulsheet.operators.skew import broadcast_if_small, lookup_join

MIN_PRECISION = 0.25

TOKEN = "[A-Za-z0-9](?:[A-Za-z0-9,./-]*[A-Za-z0-9])?"
AMOUNT = r"\A[0-9][0-9,]*(?:\.[0-9]{2})?\z"


def _labels() -> list[Column]:
    fields = {"number": "loadconfirmationnumber", "pay": "totalcarrierpay"}
    return [folded(field).alias(label) for label, field in fields.items()]


def _normalize_amount(token: Column) -> Column:
    """Format the token with two decimals and no commas, or return null if it is not an amount."""
    cents = when(token.contains("."), "").otherwise(".00")
    return when(token.rlike(AMOUNT), concat(replace(token, lit(",")), cents))


def _extract_candidates(documents: DataFrame) -> DataFrame:
    """Explode ``text`` into one ``place, token, cue`` row per candidate and cue.

    Each document also gets a row with a null ``place``, so documents without candidates are kept.
    """
    passthrough_cols = documents.drop("text").columns
    positions = (
        "filter(transform(tokens, (t, n) -> if(t RLIKE '[0-9]', n, NULL)), n -> n > 0)"
    )
    cues = "array(get(tokens, n - 1), nvl(get(tokens, n - 2), '') || ' ' || get(tokens, n - 1))"
    candidates = f"""
        transform(array_append({positions}, NULL),
                  n -> struct(n AS place, get(tokens, n) AS token, {cues} AS cues))
    """
    return (
        documents.withColumn(
            "tokens", pushdown_barrier(regexp_extract_all("text", lit(TOKEN), 0))
        )
        .selectExpr(*passthrough_cols, f"inline_outer({candidates})")
        .selectExpr(*passthrough_cols, "place", "token", "explode_outer(cues) AS cue")
        .withColumn("cue", lower("cue"))
    )


def train(documents: DataFrame, truth: DataFrame) -> DataFrame:
    """Fit on the training split and return the model as ``cue, number_score, pay_score``."""
    labelled = with_truth(
        documents.select("source_file", "text"), truth, *_labels(), how="inner"
    )
    return (
        _extract_candidates(labelled.filter("split = 'train'"))
        .dropna(subset="cue")
        .select(
            "cue",
            (lower("token") == col("number")).alias("is_number"),
            (_normalize_amount(col("token")) == col("pay")).alias("is_pay"),
        )
        .groupBy("cue")
        .agg(
            expr("count_if(is_number) / (count(is_number) + 1) AS number_score"),
            expr("count_if(is_pay) / (count(is_pay) + 1) AS pay_score"),
        )
        .filter(greatest("number_score", "pay_score") >= MIN_PRECISION)
    )


def predict(documents: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each field as the first token that follows its highest-scoring cue.

    Returns ``source_file, predicted_number, predicted_pay``.
    """

    def select_best_candidate(score_col: str, value: Column) -> Column:
        ranked = struct(-col(score_col), "place", value.alias("value"))
        return F.min(
            when((col(score_col) >= MIN_PRECISION) & isnotnull(value), ranked)
        )["value"]

    candidates = _extract_candidates(documents.select("source_file", "text"))
    return (
        lookup_join(candidates, broadcast_if_small(model), ["cue"])
        .filter("place IS NULL OR number_score IS NOT NULL")
        .groupBy("source_file")
        .agg(
            select_best_candidate("number_score", col("token")).alias(
                "predicted_number"
            ),
            select_best_candidate("pay_score", _normalize_amount(col("token"))).alias(
                "predicted_pay"
            ),
        )
    )


def with_labels(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """Add each document's ``split`` and its ground truth ``number`` and ``pay``."""
    return with_truth(predictions, truth, *_labels())


def accuracy(labelled: DataFrame) -> dict[str, float | None]:
    """Return the accuracy per field over the test rows that have a label for that field."""
    metrics = labelled.filter("split = 'test'").selectExpr(
        "try_divide(count_if(lower(predicted_number) = number), count(number)) AS number",
        "try_divide(count_if(predicted_pay = pay), count(pay)) AS pay",
    )
    return metrics.first().asDict()
