"""Risk model that prioritizes likely incorrect records for review.

Blank, truncated or overlong values and impossible timestamps indicate a failed extraction. A
logistic regression learns the weight of each fault indicator from the ground truth records.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, expr

from haulsheet.functions.expressions import array_of
from haulsheet.functions.records import differing_fields
from haulsheet.learning.labels import with_truth
from haulsheet.schema import KEYED_FIELDS, KEYED_STOPS, STOP_PARTS, stop_field
from haulsheet.sources.workspace import materialize

RISK_DECIMALS = 6

_LEADING_FIELDS = (
    "broker_name",
    "broker_fax",
    "broker_address",
    "loadconfirmationnumber",
    "totalcarrierpay",
    "carrier_mc",
    "carrier_fax",
)


def _fault_conditions() -> list[str]:
    """Return SQL predicates that indicate a possible extraction fault in a stored record."""

    def is_blank(field: str) -> str:
        return f"nvl(trim({field}), '') = ''"

    def count_blank(fields: list[str]) -> str:
        return " + ".join(f"int({is_blank(field)})" for field in fields)

    def is_malformed(name_part: str, pattern: str) -> str:
        fields = [field for field in KEYED_FIELDS if name_part in field]
        return " OR ".join(
            f"trim({field}) NOT RLIKE '^({pattern})?$'" for field in fields
        )

    def is_partly_blank(party: str) -> str:
        fields = [
            field
            for field in KEYED_FIELDS
            if field.startswith(party) and "fax" not in field
        ]
        return f"{count_blank(fields)} BETWEEN 1 AND {len(fields) - 1}"

    def build_stop_conditions(kind: str, slot: int) -> list[str]:
        blank_count = count_blank([stop_field(kind, part, slot) for part in STOP_PARTS])
        start, end = (
            stop_field(kind, f"{bound}_datetime", slot) for bound in ("start", "end")
        )
        return [
            f"{blank_count} = {len(STOP_PARTS)}",
            f"{blank_count} BETWEEN 1 AND {len(STOP_PARTS) - 1}",
            f"{end} < {start}",
            f"{start} != '' AND {start} < pickup_start_datetime_1",
        ]

    return [
        *map(is_blank, _LEADING_FIELDS),
        *map(is_partly_blank, ("broker", "carrier")),
        *(
            condition
            for stop in KEYED_STOPS
            for condition in build_stop_conditions(*stop)
        ),
        is_malformed("state", "[A-Z]{2}"),
        is_malformed("zipcode", "[0-9]{5}"),
        is_malformed("datetime", "[0-9-]{10}T[0-9:]{8}"),
        is_malformed("city", "[A-Za-z .-]+"),
        is_malformed("address", ".{8,60}"),
        is_malformed("customer", "[^ ]+ .{1,60}"),
        is_malformed("customer", "[^ ]+ [^ ]+ .+"),
        is_malformed("loadconfirmationnumber", ".*[0-9].*"),
        is_malformed("totalcarrierpay", "[0-9]{3,4}[.][0-9]{2}"),
        is_malformed("carrier_phone", ".*[1-9].*"),
        "pickup_zipcode_1 IN (delivery_zipcode_1, delivery_zipcode_2)",
    ]


def _fault_bitmask() -> Column:
    flags = " + ".join(
        f"if({condition}, {1 << bit}L, 0L)"
        for bit, condition in enumerate(_fault_conditions())
    )
    return expr(flags).alias("symptoms")


def _feature_vector() -> Column:
    flags = ", ".join(
        f"double(getbit(symptoms, {bit}))" for bit in range(len(_fault_conditions()))
    )
    return array_to_vector(expr(f"array({flags})"))


def with_fault_indicators(loads: DataFrame) -> DataFrame:
    """Return distinct rows of ``source_file`` and ``symptoms``, a bitmask of fault indicators."""
    return loads.select("source_file", _fault_bitmask()).distinct()


def labelled_records(loads: DataFrame, truth: DataFrame) -> DataFrame:
    """Return the ``with_fault_indicators`` columns plus ``split`` and the ``faulty`` label.

    A record is faulty if any of its ``KEYED_FIELDS`` differs from the ground truth.
    """
    records = loads.select(
        "source_file", _fault_bitmask(), array_of(KEYED_FIELDS).alias("actual")
    )
    differences = differing_fields(col("expected"), col("actual"), KEYED_FIELDS)
    return (
        with_truth(records.distinct(), truth, array_of(KEYED_FIELDS).alias("expected"))
        .withColumn("faulty", array_size(differences) > 0)
        .drop("expected", "actual")
    )


def train(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit on the training split, aggregated to one weighted row per bitmask and label.

    One synthetic record per class, with no indicators set, acts as a prior so that training
    succeeds with few or no labels.
    """
    prior = labelled.sparkSession.range(2, numPartitions=1).selectExpr(
        "0L", "double(id)"
    )
    weighted_examples = (
        labelled.filter("split = 'train'")
        .selectExpr("symptoms", "double(faulty) AS label")
        .union(prior)
        .groupBy("symptoms", "label")
        .count()
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=0.01, maxIter=25, tol=1e-3
    )
    return estimator.fit(
        materialize(weighted_examples.withColumn("features", _feature_vector()))
    )


def predict(records: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add the predicted ``risk`` to each record and drop the ``symptoms`` bitmask."""
    weights = enumerate(model.coefficients.toArray())
    terms = "".join(
        f" + getbit(symptoms, {bit}) * {weight:.9f}D" for bit, weight in weights
    )
    risk = expr(
        f"round(1 / (1 + exp(-({model.intercept:.9f}D{terms}))), {RISK_DECIMALS})"
    )
    return records.withColumn("risk", risk).drop("symptoms")


def area_under_roc(scored: DataFrame) -> float:
    """Return the test ROC AUC: the probability that a faulty record scores above a correct one."""
    test_scores = scored.filter("split = 'test'").selectExpr(
        "risk", "double(faulty) AS label"
    )
    return BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0).evaluate(
        test_scores
    )
