"""Check that tables that grow with the input are not broadcast, regardless of Spark's size estimate."""

from haulsheet.operators import matching
from haulsheet.plans import freight
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    create_df,
    get_executed_plan,
    collect_sorted_tuples,
)


def test_weekly_dock_totals_are_not_broadcast(spark, awkward):
    peaks_df = freight.dock_peak_overlap(spark, awkward)
    assert_same_rows(peaks_df, run_reference_sql("dock_peak_overlap", awkward))
    assert "Broadcast" not in get_executed_plan(peaks_df)


def test_matching_broadcasts_only_a_bloom_filter(spark, monkeypatch):
    plans = []

    def capture_plans(materialize_fn):
        return lambda df, **metrics: plans.append(
            get_executed_plan(df)
        ) or materialize_fn(df, **metrics)

    for name in ("materialize", "materialize_with", "store", "store_with"):
        monkeypatch.setattr(matching, name, capture_plans(getattr(matching, name)))
    blocking_fields = {
        "carrier_mc": "1",
        "pickup_start_datetime_1": "2024-03-04T08:00:00",
    }
    loads_df = create_df(
        spark,
        "stored_loads",
        [blocking_fields | {"carrier_name": name} for name in "abbbc"],
    )
    truth_df = create_df(
        spark, "keyed_loads", [blocking_fields | {"carrier_name": "b"}]
    )
    matched_df = matching.match_missing_records(truth_df, loads_df, small_group=2)
    assert collect_sorted_tuples(matched_df, "candidates", "best_source_file") == [
        (5, "doc00001.txt")
    ]
    plan_nodes = "\n".join([*plans, get_executed_plan(matched_df)]).split("+- ")
    assert ["_word" in node for node in plan_nodes if "BroadcastHashJoin" in node] == [
        True
    ]
