"""Stops, and the overlap of their appointments. All docks and loads are made up for the tests."""

import random
from datetime import datetime, timedelta

import pytest

from haulsheet.operators import skew
from haulsheet.operators.loads import load_stops
from haulsheet.operators.scheduling import dock_peak_overlap
from haulsheet.schema import stop_field
from tests.support import create_df, stage_totals, collect_sorted_tuples

START_TIME = datetime(2024, 3, 4, 8)
WINDOW = {
    "start_datetime": "2024-03-04T08:00:00",
    "end_datetime": "2024-03-04T08:00:00",
}
VISIT = {"customer": "Depot", "zipcode": "04401", **WINDOW}


def load(number, kind="pickup", slot=1, **attributes):
    stop_fields = {
        stop_field(kind, name, slot): value for name, value in attributes.items()
    }
    return {"loadconfirmationnumber": number, **stop_fields}


def test_dock_peak_overlap_prunes_addresses_before_shuffle(spark):
    random_bytes = random.Random(1).randbytes
    records = [
        load(str(n), address=random_bytes(10_000).hex(), **VISIT) for n in range(100)
    ]
    with stage_totals(spark) as metrics:
        peaks = collect_sorted_tuples(
            dock_peak_overlap(load_stops(create_df(spark, "stored_loads", records)))
        )
    assert peaks == [("04401", "DEPOT", 100, 100, START_TIME)]
    assert 0 < metrics["bytes_shuffled"] < 100_000


def test_incomplete_stops_are_retained_but_excluded_from_overlap(spark):
    records = [
        *[load("a", slot=2, address="x") | load("a", "delivery", 3, **VISIT)] * 2,
        load("b", customer="\xa0", zipcode="04401", **WINDOW),
        load("c", "delivery", start_datetime="2024-02-30T08:00:00", end_datetime=""),
        load("d", customer="", city=" \t"),
        load(None, **VISIT),
        load(" ", **VISIT),
    ]
    stops_df = load_stops(create_df(spark, "stored_loads", records))
    assert collect_sorted_tuples(
        stops_df, "load_key", "stop_no", "kind", "slot", "customer", "start_at"
    ) == [
        ("a", 1, "pickup", 2, None, None),
        ("a", 2, "delivery", 3, "DEPOT", START_TIME),
        ("b", 1, "pickup", 1, None, START_TIME),
        ("c", 1, "delivery", 1, None, None),
    ]
    assert collect_sorted_tuples(dock_peak_overlap(stops_df)) == [
        ("04401", "DEPOT", 1, 1, START_TIME)
    ]


def create_appointments_df(spark, num_rows, customer_expr, offset_minutes_expr):
    """Create one-hour appointments from customer and start offset SQL expressions over ``id``."""
    start_expr = (
        f"TIMESTAMP_NTZ '{START_TIME}' + ({offset_minutes_expr}) * INTERVAL 1 MINUTE"
    )
    return spark.range(num_rows).selectExpr(
        "'04401' AS zipcode",
        f"string({customer_expr}) AS customer",
        f"{start_expr} AS start_at",
        f"{start_expr} + INTERVAL 1 HOUR AS end_at",
    )


def test_appointment_endpoints_are_shuffled_once(spark):
    stops_df = create_appointments_df(
        spark, 200_000, "id % 10000", "(id div 10000) * 30"
    )
    with stage_totals(spark) as metrics:
        peaks = dock_peak_overlap(stops_df).collect()
    assert [tuple(row)[2:] for row in peaks] == [
        (20, 3, START_TIME + timedelta(hours=1))
    ] * 10_000
    assert metrics["rows_shuffled"] < 2 * 400_000


def test_hot_dock_key_is_preaggregated_before_shuffle(spark):
    stops_df = create_appointments_df(spark, 200_000, "if(id < 500, id, -1)", "0")
    with stage_totals(spark) as metrics:
        peaks = dock_peak_overlap(stops_df).collect()
    assert sorted(row.peak for row in peaks) == [1] * 500 + [199_500]
    assert metrics["rows_shuffled"] < 10_000


def test_uniform_keys_are_flagged_as_hot_above_threshold(spark, monkeypatch):
    monkeypatch.setattr(skew, "CROWD_BUCKETS", 2)
    df = spark.range(1000).selectExpr("id % 10 AS key")
    counts = [
        df.filter(skew.may_be_hot_key(df, ["key"], threshold)).count()
        for threshold in (99, 1000)
    ]
    assert counts == [1000, 0]


@pytest.mark.parametrize("buckets", [1, 256, 4096], ids=["unmerged", "mixed", "merged"])
def test_peak_overlap_across_week_and_year_boundaries(spark, monkeypatch, buckets):
    monkeypatch.setattr(skew, "CROWD_BUCKETS", buckets)
    rng = random.Random(1)
    timestamps = [datetime.min, datetime(9999, 12, 31, 23, 59, 59)] + [
        datetime(2024, 12, 23) + timedelta(days, seconds)
        for days in (0, 3, 7, 9, 14, 400)
        for seconds in (-1, 0, 1)
    ]
    rows, expected = [], []
    for customer in map(str, range(100, 160)):
        windows = [
            sorted(rng.choices(timestamps, k=2)) for _ in range(rng.randint(1, 12))
        ]
        rows += [
            ("04401", customer, start.isoformat(), end.isoformat())
            for start, end in windows
        ]
        overlap_counts = {
            ts: sum(start <= ts <= end for start, end in windows)
            for ts, _ in sorted(windows)
        }
        peak_at = max(overlap_counts, key=overlap_counts.get)
        expected.append(
            ("04401", customer, len(windows), overlap_counts[peak_at], str(peak_at))
        )
    stops_df = spark.createDataFrame(
        rows, ["zipcode", "customer", "start_at", "end_at"]
    )
    timestamp_cols = {
        name: stops_df[name].cast("timestamp_ntz") for name in ("start_at", "end_at")
    }
    peaks_df = dock_peak_overlap(stops_df.withColumns(timestamp_cols))
    assert (
        collect_sorted_tuples(
            peaks_df.withColumn("peak_at", peaks_df.peak_at.cast("string"))
        )
        == expected
    )
