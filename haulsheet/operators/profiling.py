"""Profile the loads table with exact fill rates, and sketches where exact results are expensive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    lit,
    posexplode,
    shiftleft,
    substring,
    transform,
    unix_date,
)

from haulsheet.functions.expressions import array_of, name_at, pushdown_barrier
from haulsheet.functions.text import folded, is_filled
from haulsheet.schema import LOAD_FIELDS

BASELINE_MONTHS = 3
MIN_RECORDS_FOR_ALERT = 10

# 2^14 registers give a standard error of 0.8%.
HLL_BITS = 14

# Tracking this many values keeps the top-k count error within 0.1% of the total row count.
TRACKED_VALUES = 3000
FREQUENT_SHARE = 0.0075

# A KLL sketch of this size has a rank error below 0.1%.
KLL_SIZE = 4096
PERCENTILES = (5, 25, 50, 75, 95, 99)

ACTIVE_DAYS = 28


def _fill_counts(loads: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``records`` and ``filled`` per group and field, shuffling each record as a bitmask."""
    fill_mask = aggregate(
        array_of(reversed(LOAD_FIELDS)),
        lit(0).cast("bigint"),
        lambda mask, value: shiftleft(mask, 1).bitwiseOR(
            is_filled(value).cast("bigint")
        ),
    )
    return (
        loads.select("source_file", *group_cols, fill_mask.alias("bits"))
        .distinct()
        .groupBy(*group_cols, "bits")
        .count()
        .withColumn("n", expr(f"explode(sequence(0, {len(LOAD_FIELDS) - 1}))"))
        .groupBy(*group_cols, "n")
        .agg(
            F.sum("count").alias("records"),
            expr("sum(count * getbit(bits, n)) AS filled"),
        )
        .select(
            *group_cols,
            name_at(LOAD_FIELDS, col("n")).alias("field"),
            "records",
            "filled",
        )
    )


def fill_rates(loads: DataFrame) -> DataFrame:
    """Compute each field's fill rate per source and overall. Overall rows have a null source."""
    return (
        _fill_counts(loads, "source")
        .groupingSets([["source", "field"], ["field"]], "source", "field")
        .agg(F.sum("records").alias("records"), F.sum("filled").alias("filled"))
        .withColumn("fill_rate", expr("filled / records"))
    )


def fill_rate_drift(loads: DataFrame) -> DataFrame:
    """Compute monthly fill rates and flag those that fall below half of the trailing baseline."""
    with_month = loads.withColumn("month", substring("processed_at", 1, 7))
    month_window = Window.partitionBy("source", "field").orderBy("month")
    baseline_window = month_window.rowsBetween(-BASELINE_MONTHS, -1)
    return (
        _fill_counts(with_month, "source", "month")
        .withColumns(
            {
                "baseline_records": coalesce(
                    F.sum("records").over(baseline_window), lit(0)
                ),
                "baseline_filled": F.sum("filled").over(baseline_window),
            }
        )
        .selectExpr(
            "source",
            "month",
            "field",
            "records",
            "filled / records AS fill_rate",
            "baseline_records",
            "try_divide(baseline_filled, baseline_records) AS baseline_rate",
            f"""least(records, baseline_records) >= {MIN_RECORDS_FOR_ALERT}
                AND 2BD * filled * baseline_records < 1BD * baseline_filled * records AS alert""",
        )
    )


def field_cardinality(loads: DataFrame) -> DataFrame:
    """Estimate the number of distinct normalized values per field, by source and overall.

    A single pass builds an HLL sketch per source and field. The overall estimate merges them.
    """
    sketches = ", ".join(
        f"hll_sketch_agg(v[{n}], {HLL_BITS})" for n in range(len(LOAD_FIELDS))
    )
    values = transform(array_of(LOAD_FIELDS), folded)
    return (
        loads.select("source", pushdown_barrier(values).alias("v"))
        .groupBy("source")
        .agg(expr(f"array({sketches}) AS sketches"))
        .selectExpr("source", "posexplode(sketches) AS (n, sketch)")
        .withColumn("field", name_at(LOAD_FIELDS, col("n")))
        .groupingSets([["source", "field"], ["field"]], "source", "field")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_values"))
    )


def frequent_values(loads: DataFrame, min_share: float = FREQUENT_SHARE) -> DataFrame:
    """Return each field's normalized values with an estimated row share of ``min_share`` or more."""
    top_k = int(1 / min_share) + 2
    return (
        loads.select(posexplode(array_of(LOAD_FIELDS)).alias("n", "raw"))
        .select("n", folded("raw").alias("value"))
        .groupBy("n")
        .agg(
            count("*").alias("records"),
            expr(f"approx_top_k(value, {top_k}, {max(top_k, TRACKED_VALUES)}) AS top"),
        )
        .select(name_at(LOAD_FIELDS, col("n")).alias("field"), "records", inline("top"))
        .filter(f"item IS NOT NULL AND count >= records * {min_share}")
        .selectExpr("field", "item AS value", "count AS occurrences")
    )


def pay_quantiles(current_loads: DataFrame) -> DataFrame:
    """Estimate pay percentiles for current loads, per source and overall.

    The sketch stores integer cents, so every estimate is an amount that occurs in the data.
    """
    ranks = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    return (
        current_loads.dropna(subset="pay")
        .selectExpr("source", "bigint(pay * 100) AS cents")
        .rollup("source")
        .agg(
            count("*").alias("loads"),
            kll_sketch_agg_bigint("cents", KLL_SIZE).alias("kll"),
        )
        .selectExpr(
            "*", f"posexplode(kll_sketch_get_quantile_bigint(kll, array({ranks})))"
        )
        .select(
            "source",
            get(lit(list(PERCENTILES)), "pos").alias("percentile"),
            "loads",
            expr("CAST(col * 0.01 AS decimal(18,2)) AS pay"),
        )
    )


def active_carriers(current_loads: DataFrame, days: int = ACTIVE_DAYS) -> DataFrame:
    """Estimate the distinct carriers with a pickup in the trailing ``days``, per source and day.

    The window merges one sketch per day, regardless of how many loads a source has.
    """
    window = (
        Window.partitionBy("source").orderBy(unix_date("day")).rangeBetween(1 - days, 0)
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch").over(window))
    return (
        current_loads.dropna(subset=["carrier_mc", "pickup_at"])
        .groupBy("source", col("pickup_at").cast("date").alias("day"))
        .agg(
            count("*").alias("loads"),
            hll_sketch_agg("carrier_mc", HLL_BITS).alias("sketch"),
        )
        .select("source", "day", "loads", estimate.alias("active_carriers"))
    )
