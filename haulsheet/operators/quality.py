"""Data quality checks on the loads table that do not require ground truth.

The table may contain duplicate rows. Each check deduplicates after selecting only the data it
needs, so the wide records are never shuffled.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    equal_null,
    inline,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    transform,
    when,
)

from haulsheet.functions.expressions import array_of, name_at
from haulsheet.functions.records import WELL_FORMED_PAY, load_key, populated_slots
from haulsheet.functions.text import (
    alphanumerics,
    trim_to_null,
    digits,
    folded,
    empty_to_null,
    trimmed,
)
from haulsheet.functions.times import parse_stored_time
from haulsheet.operators.skew import broadcast_if_small, lookup_join, top_per_key
from haulsheet.operators.validation import filter_by_load_key
from haulsheet.schema import LOAD_FIELDS
from haulsheet.sources.workspace import materialize

SAMPLE_PER_SOURCE = 20


def _fields_containing(substring: str) -> list[str]:
    return [name for name in LOAD_FIELDS if substring in name]


def _check_rule(
    rule: str, fields: Sequence[str], is_invalid: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``is_invalid(value, index)`` per field, giving ``struct(field, rule, value)`` or null."""

    def check(value: Column, index: Column) -> Column:
        violation = struct(
            name_at(fields, index).alias("field"),
            lit(rule).alias("rule"),
            value.alias("value"),
        )
        return when((value != "") & is_invalid(value, index), violation)

    return transform(transform(array_of(fields), trimmed), check)


def rule_violations(loads: DataFrame) -> DataFrame:
    """Return one row per malformed or inconsistent value. Blank values are skipped."""
    starts = _fields_containing("_start_")
    ends = _fields_containing("_end_")

    def is_before(value: Column, other: Column) -> Column:
        # Valid timestamps sort lexicographically, so run the much cheaper string comparison first.
        return (value < trimmed(other)) & (
            parse_stored_time(value) < parse_stored_time(other)
        )

    checks = concat(
        _check_rule(
            "bad_pay", ["totalcarrierpay"], lambda pay, _: ~pay.rlike(WELL_FORMED_PAY)
        ),
        _check_rule(
            "bad_zip",
            _fields_containing("_zip"),
            lambda code, _: ~code.rlike(r"\A[0-9]{5}\z"),
        ),
        _check_rule(
            "bad_state",
            _fields_containing("_state"),
            lambda s, _: ~s.rlike(r"\A[A-Z]{2}\z"),
        ),
        _check_rule(
            "bad_time",
            [*starts, *ends],
            lambda time, _: isnull(parse_stored_time(time)),
        ),
        _check_rule(
            "ends_before_start",
            ends,
            lambda end, n: is_before(end, array_of(starts)[n]),
        ),
        _check_rule(
            "delivery_before_pickup",
            _fields_containing("delivery_start_"),
            lambda start, _: is_before(start, col("pickup_start_datetime_1")),
        ),
    )
    return loads.select("source_file", inline(array_compact(checks))).distinct()


def verify_stop_zipcodes(loads: DataFrame, zip_places: DataFrame) -> DataFrame:
    """Check each stop's city and state against its ZIP code to catch values from adjacent stops."""

    def differs(field: str) -> Column:
        return ~equal_null(folded(field), folded(f"known_{field}"))

    zip_lookup = zip_places.selectExpr(
        "zipcode", "city AS known_city", "state AS known_state"
    )
    stops = loads.select(
        "source_file", inline(populated_slots(("city", "state", "zipcode")))
    )
    status = (
        when(isnull("zipcode"), "no_zip")
        .when(isnull("known_state"), "unknown_zip")
        .when(differs("state"), "state_differs")
        .when(differs("city"), "city_differs")
        .otherwise("ok")
    )
    stops = stops.distinct().withColumn("zipcode", trim_to_null("zipcode"))
    return lookup_join(stops, broadcast_if_small(zip_lookup), ["zipcode"]).select(
        "source_file", "kind", "slot", *zip_lookup.columns, status.alias("status")
    )


def verify_carriers(loads: DataFrame, carriers: DataFrame) -> DataFrame:
    """Check each record's carrier against the registry, ignoring punctuation and whitespace."""

    def matches(clean: Callable[[str], Column], field: str) -> Column:
        is_equal = empty_to_null(clean(f"carrier_{field}")) == empty_to_null(
            clean(f"registered_{field}")
        )
        return is_equal.alias(f"{field}_matches")

    load_carriers = (
        loads.select("source_file", "carrier_mc", "carrier_name", "carrier_phone")
        .distinct()
        .withColumn("carrier_mc", trim_to_null("carrier_mc"))
        .dropna(subset="carrier_mc")
    )
    registry = carriers.selectExpr(
        "carrier_mc",
        "true AS listed",
        "carrier_name AS registered_name",
        "carrier_phone AS registered_phone",
    )
    return lookup_join(load_carriers, registry, ["carrier_mc"]).select(
        "source_file",
        "carrier_mc",
        isnotnull("listed").alias("registered"),
        "registered_name",
        matches(alphanumerics, "name"),
        matches(digits, "phone"),
    )


def review_sample(
    loads: DataFrame, truth: DataFrame, size: int = SAMPLE_PER_SOURCE
) -> DataFrame:
    """Draw a deterministic per-source sample of records without ground truth, with weights."""
    records = loads.select("source_file", "source", load_key()).distinct()
    unlabeled = filter_by_load_key(records, truth.select(load_key()), "left_anti")
    eligible = materialize(unlabeled.drop("load_key"))
    sampled = top_per_key(
        eligible, ["source"], [sha2("source_file", 256)], size, "draw"
    )
    return sampled.join(eligible.groupBy("source").count(), "source").selectExpr(
        "source_file",
        "source",
        "draw",
        "count AS eligible",
        f"count / least(count, {size}) AS weight",
    )
