"""Appointment time analysis using sweep-line algorithms instead of range joins.

Rows for a high-volume location are pre-aggregated per second and then partitioned into time
buckets, so its row count per task is bounded by the number of seconds in a bucket.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    greatest,
    isnotnull,
    least,
    when,
    year,
)

from haulsheet.functions.times import wall_clock_seconds
from haulsheet.operators.skew import (
    lookup_join,
    may_be_hot_key,
    running_totals,
    top_per_key,
)
from haulsheet.sources.workspace import materialize

DOCK_KEY = ["zipcode", "customer"]
BACKHAUL_SECONDS = 48 * 3600
WEEK_SECONDS = 7 * 24 * 3600


def _dock_occupancy_deltas(stops: DataFrame) -> DataFrame:
    """Return appointments ``opened`` and the occupancy delta ``step`` per dock and ``moment``.

    Pre-aggregating by timestamp requires a shuffle, so it is done only for hot (dock, week) keys.
    """
    events = "stack(2, start_at, 1, 1, end_at + INTERVAL 1 SECOND, -1, 0) AS (moment, step, opened)"
    appointments = stops.dropna(subset=DOCK_KEY).filter("start_at <= end_at")
    deltas = (
        materialize(appointments.select(*DOCK_KEY, "start_at", "end_at"))
        .selectExpr(*DOCK_KEY, events)
        .withColumn("week", expr("trunc(date(moment), 'week')"))
    )
    is_hot = may_be_hot_key(deltas, [*DOCK_KEY, "week"], WEEK_SECONDS)
    aggregated = (
        deltas.filter(is_hot)
        .groupBy(*DOCK_KEY, "week", "moment")
        .agg(F.sum("step").alias("step"), F.sum("opened").alias("opened"))
    )
    return deltas.filter(~is_hot).unionByName(aggregated)


def dock_peak_overlap(stops: DataFrame) -> DataFrame:
    """Return each facility's peak number of concurrent appointments and when it first occurs.

    Appointment intervals are inclusive, so each closes one second after its end time. Each week's
    peak is computed from zero, then offset by the appointments still open from earlier weeks.
    """
    peak_aggs = [
        F.sum("opened").alias("opened"),
        F.max("open").alias("open"),
        expr("min_by(moment, struct(-open, moment)) AS moment"),
    ]
    # A range frame includes all rows with the same timestamp, whether pre-aggregated or not.
    running_window = (
        Window.partitionBy(*DOCK_KEY, "week")
        .orderBy("moment")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    weekly_peaks = (
        _dock_occupancy_deltas(stops)
        .withColumn("open", F.sum("step").over(running_window))
        .groupBy(*DOCK_KEY, "week")
        .agg(F.sum("step").alias("step"), *peak_aggs)
    )
    return (
        running_totals(
            weekly_peaks, DOCK_KEY, year("week"), ["week"], {"open_at_end": "step"}
        )
        .withColumn("open", expr("open + open_at_end - step"))
        .groupBy(*DOCK_KEY)
        .agg(*peak_aggs)
        .selectExpr(
            *DOCK_KEY, "opened AS appointments", "open AS peak", "moment AS peak_at"
        )
    )


def _worse_offer(offer: Column, other: Column) -> Column:
    """Return the worse of two offers, or null if either is null. Better offers sort first."""
    return when(isnotnull(offer) & isnotnull(other), greatest(offer, other))


def _accumulate_offers(
    per_second: DataFrame, side: str, window: WindowSpec
) -> DataFrame:
    """Replace one side's per-second offers with their running count, best and runner-up."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    count, best, runner_up = (
        f"{side}_{suffix}" for suffix in ("offers", "best", "runner_up")
    )
    earlier_best = F.min(best).over(window.rowsBetween(Window.unboundedPreceding, -1))
    runner_up_candidate = least(runner_up, _worse_offer(col(best), col("earlier_best")))
    return per_second.withColumn("earlier_best", earlier_best).withColumns(
        {
            count: F.sum(count).over(running_window),
            best: least(best, "earlier_best"),
            runner_up: F.min(runner_up_candidate).over(running_window),
        }
    )


def _offers_by_second(current_loads: DataFrame) -> DataFrame:
    """Return the offer count and the top two offers per ZIP code and second, as separate rows."""
    offers = current_loads.dropna(subset=["origin_zip", "pickup_at", "pay"]).select(
        col("origin_zip").alias("zipcode"),
        wall_clock_seconds("pickup_at").alias("second"),
        expr("struct(-pay AS cost, pickup_at, load_key) AS offer"),
    )
    counts = offers.groupBy("zipcode", "second").agg(F.count("*").alias("offers"))
    top_offers = top_per_key(offers, ["zipcode", "second"], ["offer"], 2, "place")
    return counts.unionByName(top_offers, allowMissingColumns=True)


def _deliveries(current_loads: DataFrame, horizon: int) -> DataFrame:
    """Return each load's delivery ZIP code and time, and whether it matches its own pickup."""
    is_self_match = f"""
        pay IS NOT NULL AND origin_zip = dest_zip
        AND bigint(pickup_at - delivery_at) BETWEEN 1 AND {horizon}
    """
    return current_loads.dropna(subset=["dest_zip", "delivery_at"]).select(
        "load_key",
        col("dest_zip").alias("zipcode"),
        wall_clock_seconds("delivery_at").alias("second"),
        expr(f"if({is_self_match}, 1, 0) AS own_offers"),
    )


def backhaul_matches(
    current_loads: DataFrame, horizon: int = BACKHAUL_SECONDS
) -> DataFrame:
    """Match each load to the best-paying other load leaving its destination within the horizon.

    Time is split into buckets of ``horizon`` seconds. A delivery's search range covers the *rest*
    of its bucket and the start of the *next* one, up to the same offset. A backward and a forward
    sweep compute the two parts. The runner-up is kept because the best offer may be a self-match.
    """
    current_loads = materialize(
        current_loads.select(
            "load_key", "pay", "origin_zip", "pickup_at", "dest_zip", "delivery_at"
        )
    )
    deliveries = _deliveries(current_loads, horizon)
    # Key each offer by the last and the first delivery second that it can match.
    # If that range aligns exactly with one bucket, the backward sweep alone covers it.
    offer_events = (
        _offers_by_second(current_loads)
        .selectExpr("*", f"stack(2, 'rest', 1, 'next', {horizon}) AS (side, lead)")
        .withColumn("second", expr("second - lead"))
        .filter(f"side = 'rest' OR pmod(second, {horizon}) > 0")
    )
    offer_aggs = [
        expr(f"{agg_sql} FILTER (WHERE side = '{side}') AS {side}_{suffix}")
        for side in ("rest", "next")
        for suffix, agg_sql in {
            "offers": "sum(offers)",
            "best": "min(if(place = 1, offer, NULL))",
            "runner_up": "min(if(place = 2, offer, NULL))",
        }.items()
    ]
    per_second = (
        offer_events.unionByName(
            deliveries.select("zipcode", "second"), allowMissingColumns=True
        )
        .groupBy("zipcode", "second")
        .agg(expr("bool_or(side IS NULL) AS asked"), *offer_aggs)
        .withColumn("stretch", expr(f"second - pmod(second, {horizon})"))
    )
    bucket_window = Window.partitionBy("zipcode", "stretch")
    accumulated = _accumulate_offers(
        per_second, "rest", bucket_window.orderBy(desc("second"))
    )
    accumulated = _accumulate_offers(
        accumulated, "next", bucket_window.orderBy("second")
    )
    runner_up_candidate = _worse_offer(col("rest_best"), col("next_best"))
    offers_in_range = accumulated.filter("asked").select(
        "zipcode",
        "second",
        expr("nvl(rest_offers, 0) + nvl(next_offers, 0) AS offers"),
        least("rest_best", "next_best").alias("best"),
        least("rest_runner_up", "next_runner_up", runner_up_candidate).alias(
            "runner_up"
        ),
    )
    return (
        lookup_join(deliveries, offers_in_range, ["zipcode", "second"], "inner")
        .withColumn("match", expr("if(best.load_key = load_key, runner_up, best)"))
        .selectExpr(
            "load_key",
            "offers - own_offers AS candidates",
            "match.load_key AS best_load_key",
            "-match.cost AS best_pay",
            "match.pickup_at AS best_pickup_at",
        )
    )
