"""Load pay analytics by source, carrier, lane and peer group.

Every function takes the result of ``current_loads``. A lane is an ordered pair of states.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lag,
    try_divide,
    when,
)

from haulsheet.functions.times import wall_clock_seconds
from haulsheet.operators.skew import lookup_join, running_totals, top_per_key
from haulsheet.sources.workspace import materialize

LANE_KEY = ["origin_state", "dest_state"]
SHIPMENT_KEY = ["origin_zip", "pickup_at", "dest_zip"]

TOP_CARRIERS = 3
PEER_WINDOW_SECONDS = 720 * 3600
MIN_PEERS = 5
WEEK_SECONDS = 7 * 24 * 3600


def pay_rollup(loads: DataFrame) -> DataFrame:
    """Roll up load counts and pay by source, month and carrier. ``level`` identifies the grain."""
    level_expr = """
        CASE grouping_id() WHEN 0 THEN 'carrier' WHEN 1 THEN 'month' WHEN 3 THEN 'source'
        ELSE 'all' END AS level
    """
    return (
        loads.withColumn("month", expr("left(string(pickup_at), 7)"))
        .rollup("source", "month", "carrier_mc")
        .agg(
            expr(level_expr),
            count("*").alias("loads"),
            count("pay").alias("priced_loads"),
            F.sum("pay").alias("total_pay"),
        )
        .select(
            "level",
            "source",
            "month",
            "carrier_mc",
            "loads",
            "priced_loads",
            "total_pay",
        )
    )


def lane_rates(loads: DataFrame) -> DataFrame:
    """Compute the exact median pay per lane and month, and its month-over-month ratio.

    Loads are counted per pay amount and ranked in $1,000 buckets, so even a heavily skewed lane
    never has all its amounts processed by a single task.
    """
    group_keys = [*LANE_KEY, "month"]
    pay_counts = (
        loads.dropna(subset=[*LANE_KEY, "pickup_at", "pay"])
        .groupBy(*LANE_KEY, expr("trunc(date(pickup_at), 'month') AS month"), "pay")
        .count()
    )
    ranked = running_totals(
        pay_counts, group_keys, expr("pay div 1000"), ["pay"], {"rank": "count"}
    )
    lane_window = Window.partitionBy(*LANE_KEY).orderBy("month")
    is_consecutive_month = add_months(lag("month").over(lane_window), 1) == col("month")
    ratio = try_divide("median_pay", lag("median_pay").over(lane_window))
    lower_median = "min(if(2 * rank >= final_rank, pay, NULL))"
    upper_median = "min(if(2 * rank > final_rank, pay, NULL))"
    return (
        ranked.groupBy(*group_keys)
        .agg(
            F.sum("count").alias("loads"),
            F.min("pay").alias("min_pay"),
            expr(f"double({lower_median} + {upper_median}) / 2 AS median_pay"),
            F.max("pay").alias("max_pay"),
        )
        .withColumn("change_ratio", when(is_consecutive_month, ratio))
    )


def top_carriers(loads: DataFrame, top_n: int = TOP_CARRIERS) -> DataFrame:
    """Return each lane's top carriers by load count, with their share of the lane's loads."""
    carrier_totals = materialize(
        loads.dropna(subset=[*LANE_KEY, "carrier_mc"])
        .groupBy(*LANE_KEY, "carrier_mc")
        .agg(count("*").alias("loads"), expr("coalesce(sum(pay), 0) AS total_pay"))
    )
    lane_totals = carrier_totals.groupBy(*LANE_KEY).agg(
        F.sum("loads").alias("lane_loads")
    )
    order_by = [desc("loads"), desc("total_pay"), "carrier_mc"]
    return (
        top_per_key(carrier_totals, LANE_KEY, order_by, top_n, "place")
        .join(lane_totals, LANE_KEY)
        .selectExpr(
            *LANE_KEY,
            "place",
            "carrier_mc",
            "loads",
            "total_pay",
            "loads / lane_loads share",
        )
    )


def lane_price_check(loads: DataFrame) -> DataFrame:
    """Compare each load's pay with its lane's mean over the 30 days before pickup.

    Each load emits a +1 event one second after pickup and a -1 event 30 days later. Running totals
    of those events give the sliding window's count and pay at any time, which avoids a self-join.
    """
    priced_loads = materialize(
        loads.dropna(subset=[*LANE_KEY, "pickup_at", "pay"]).select(
            "load_key",
            *LANE_KEY,
            "pay",
            wall_clock_seconds("pickup_at").alias("second"),
        )
    )
    events_expr = (
        f"stack(3, 0, 0, 1, 1, {PEER_WINDOW_SECONDS + 1}, -1) AS (delay, step)"
    )
    deltas = (
        priced_loads.selectExpr(*LANE_KEY, "pay", "second", events_expr)
        .groupBy(*LANE_KEY, expr("second + delay AS second"))
        .agg(
            F.sum("step").alias("step"),
            expr("sum(step * pay) AS step_pay"),
            expr("bool_or(step = 0) AS asked"),
        )
    )
    week = expr(f"second div {WEEK_SECONDS}")
    totals = running_totals(
        deltas, LANE_KEY, week, ["second"], {"peers": "step", "paid": "step_pay"}
    )
    peer_totals = totals.filter("asked").select(*LANE_KEY, "second", "peers", "paid")
    return lookup_join(
        priced_loads, peer_totals, [*LANE_KEY, "second"], "inner"
    ).selectExpr(
        "load_key",
        "pay",
        "peers",
        "try_divide(double(paid), peers) AS peer_mean",
        f"peers >= {MIN_PEERS} AND (pay * peers > 2 * paid OR 2 * pay * peers < paid) AS suspect",
    )


def find_double_brokered(loads: DataFrame) -> DataFrame:
    """Find loads whose shipment was booked by multiple sources, with the gap to its highest pay."""
    bookings = materialize(
        loads.dropna(subset=SHIPMENT_KEY).select(
            "load_key", "source", "pay", *SHIPMENT_KEY
        )
    )
    shipments = (
        bookings.groupBy(*SHIPMENT_KEY)
        .agg(
            F.min("load_key").alias("shipment_key"),
            count("*").alias("loads"),
            count_distinct("source").alias("sources"),
            F.max("pay").alias("top_pay"),
        )
        .filter("sources > 1")
    )
    pay_gap_expr = "CAST(top_pay - pay AS decimal(18,2)) AS pay_gap"
    return lookup_join(bookings, shipments, SHIPMENT_KEY, "inner").selectExpr(
        "load_key", "shipment_key", "source", "loads", "sources", "pay", pay_gap_expr
    )
