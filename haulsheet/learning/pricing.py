"""Regression model that predicts a load's pay from its route, date and broker.

The model is linear in log pay, so broker and seasonal effects are multiplicative and every
prediction is positive. It is refitted without the outliers from the first fit, which are mostly
incorrectly extracted amounts and wrong ZIP codes.
"""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    col,
    exp,
    greatest,
    least,
    lit,
    ln,
    upper,
)

from haulsheet.functions.text import trim_to_null
from haulsheet.functions.times import parse_stored_time
from haulsheet.learning.labels import split_of
from haulsheet.operators.loads import route_lengths

HASHED_FEATURES = 512
OUTLIER_RATIO = 1.5
PAY_RANGE = (0.01, 1e16)

# SQL expression for each route feature. Two log-distance terms capture the nonlinearity of a
# fixed charge combined with a per-mile rate.
FEATURES = {
    "short_haul": "if(placed > 1, ln(direct_miles + 50), 0D)",
    "long_haul": "if(placed > 1, ln(direct_miles + 500), 0D)",
    "detour": "nvl(ln((placed_miles + 50) / (direct_miles + 50)), 0D)",
    "stop_count": "double(stops)",
    "coverage": "nvl2(placed_miles, if(placed = stops, 'all', 'some'), 'none')",
    "broker": "source",
    "origin": "origin_state",
    "month": "string(month(date(pickup_at)))",
    "weekday": "string(weekday(date(pickup_at)))",
}


def build_route_features(loads: DataFrame, zip_places: DataFrame) -> DataFrame:
    """Return ``load_key, split, pay`` and the feature columns for each current load."""
    routes = route_lengths(
        loads,
        zip_places,
        "source",
        upper(trim_to_null("pickup_state_1")).alias("origin_state"),
        parse_stored_time("pickup_start_datetime_1").alias("pickup_at"),
    )
    split = split_of("load_key", col("pay") > 0, otherwise="unpriced")
    return routes.withColumn("split", split).selectExpr(
        "load_key",
        "split",
        "pay",
        *(f"{sql} AS {name}" for name, sql in FEATURES.items()),
    )


def train(routes: DataFrame) -> PipelineModel | None:
    """Fit on the training split, in one pass per fit. Return ``None`` if the split is empty."""
    examples = routes.filter("split = 'train'").withColumn("label", ln("pay"))
    if examples.isEmpty():
        return None
    hasher = FeatureHasher(
        numFeatures=HASHED_FEATURES, inputCols=[*FEATURES], outputCol="features"
    )
    pipeline = Pipeline(
        stages=[hasher, LinearRegression(solver="normal", regParam=0.001)]
    )
    initial_model = pipeline.fit(examples)
    is_inlier = F.abs(col("prediction") - col("label")) <= math.log(OUTLIER_RATIO)
    inliers = (
        initial_model.transform(examples).filter(is_inlier).select(*examples.columns)
    )
    return initial_model if inliers.isEmpty() else pipeline.fit(inliers)


def predict(routes: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return ``load_key, split, pay, predicted_pay``.

    Predictions are rounded to cents, or null if there is no model.
    """
    predicted = lit(None).cast("double")
    if model is not None:
        min_pay, max_pay = map(lit, PAY_RANGE)
        routes = model.transform(routes)
        predicted = F.round(least(greatest(exp("prediction"), min_pay), max_pay), 2)
    return routes.select("load_key", "split", "pay", predicted.alias("predicted_pay"))


def median_errors(predictions: DataFrame) -> dict[str, float | None]:
    """Return the median absolute test error of the model and of a median-pay baseline."""
    median_pay = predictions.filter("split = 'train'").selectExpr(
        "approx_percentile(double(pay), 0.5)"
    )
    estimates = {
        "model": col("predicted_pay"),
        "baseline": lit(median_pay.first()[0]).cast("double"),
    }
    errors = (
        approx_percentile(F.abs(col("pay") - estimate), 0.5).alias(name)
        for name, estimate in estimates.items()
    )
    return predictions.filter("split = 'test'").agg(*errors).first().asDict()
