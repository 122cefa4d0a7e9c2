"""Tests that sketch estimates match exact results within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from haulsheet.operators import profiling
from haulsheet.plans import audits, freight
from haulsheet.schema import LOAD_FIELDS
from haulsheet.sources.tables import as_strings
from tests.support import run_reference_sql, data_dir, collect_sorted_tuples


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward):
    return awkward if request.param == "awkward" else data_dir("sf0.01")


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def test_field_cardinality(spark, folder):
    distinct_values = defaultdict(set)
    for row in run_reference_sql("stored_values", folder).to_pylist():
        for source in (row["source"], None):
            distinct_values[source, row["field"]] |= {row["folded"]} - {None}
    estimates = collect_sorted_tuples(audits.approx_field_cardinality(spark, folder))
    assert len(estimates) == len(distinct_values)
    assert all(
        is_within_tolerance(count, len(distinct_values[source, field]))
        for source, field, count in estimates
    )


def test_frequent_values(spark, folder):
    rows = run_reference_sql("normalize_strings", folder).to_pylist()
    exact_counts = Counter(
        (field, row[field]) for row in rows for field in LOAD_FIELDS if row[field]
    )
    estimates = {
        row[:2]: row[2]
        for row in audits.approx_frequent_values(spark, folder).collect()
    }
    assert estimates.keys() >= {
        key for key, count in exact_counts.items() if count >= len(rows) / 100
    }
    for key, count in estimates.items():
        assert exact_counts[key] >= len(rows) / 200 >= abs(count - exact_counts[key])


def test_pay_quantiles(spark, folder):
    pay_by_source = defaultdict(list)
    for load in run_reference_sql("current_loads", folder).to_pylist():
        for source in (load["source"], None) if load["pay"] is not None else ():
            pay_by_source[source].append(load["pay"])
    estimates = collect_sorted_tuples(freight.approx_pay_quantiles(spark, folder))
    assert len(estimates) == 6 * len(pay_by_source)
    for source, percentile, load_count, pay in estimates:
        assert load_count == len(pay_by_source[source]) and pay in pay_by_source[source]
        assert (
            100 * sum(value < pay for value in pay_by_source[source])
            <= (percentile + 0.5) * load_count
        )
        assert (
            100 * sum(value <= pay for value in pay_by_source[source])
            >= (percentile - 0.5) * load_count
        )


def test_active_carriers(spark, folder):
    daily_carriers = defaultdict(list)
    for load in run_reference_sql("current_loads", folder).to_pylist():
        if load["carrier_mc"] and load["pickup_at"]:
            daily_carriers[load["source"], load["pickup_at"].date()].append(
                load["carrier_mc"]
            )
    estimates = collect_sorted_tuples(freight.approx_active_carriers(spark, folder))
    assert len(estimates) == len(daily_carriers)
    for source, day, load_count, estimate in estimates:
        active_carriers = {
            mc
            for days_ago in range(28)
            for mc in daily_carriers[source, day - timedelta(days_ago)]
        }
        assert load_count == len(daily_carriers[source, day]) and is_within_tolerance(
            estimate, len(active_carriers)
        )


def test_error_bounds_hold_beyond_sketch_capacity(spark):
    df = spark.range(60_000).selectExpr(
        "'A' AS source",
        "CAST(id AS decimal(18,2)) AS pay",
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS carrier_mc",
    )
    loads_df = as_strings(df, LOAD_FIELDS, keep=["source"])
    ((field, value, count),) = profiling.frequent_values(loads_df).collect()
    assert (field, value) == ("carrier_mc", "-1") and abs(count - 600) <= 300
    cardinalities = (
        profiling.field_cardinality(loads_df).filter("field = 'carrier_mc'").collect()
    )
    assert [
        is_within_tolerance(row.distinct_values, 59_162) for row in cardinalities
    ] == [True, True]
    for row in profiling.pay_quantiles(df).collect():
        assert abs(row.pay - 600 * row.percentile) <= 300
