"""Typed, deduplicated loads and stops derived from the all-string loads table."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    element_at,
    expr,
    first,
    isnull,
    lag,
    lit,
    max_by,
    size,
    transform,
    try_element_at,
    upper,
    when,
)

from haulsheet.functions.geography import great_circle_miles
from haulsheet.functions.records import load_key, parse_stored_pay, populated_slots
from haulsheet.functions.text import trim_to_null, is_filled, empty_to_null, trimmed
from haulsheet.functions.times import parse_stored_time
from haulsheet.operators.skew import broadcast_if_small, first_per_key, lookup_join
from haulsheet.schema import ROUTE_ORDER, STOP_COLUMNS, STOP_SLOTS, stop_field


def latest_per_load(records: DataFrame) -> DataFrame:
    """Return the last processed record per ``load_key``, breaking ties by greatest file name."""
    return first_per_key(
        records, ["load_key"], [desc("processed_at"), desc("source_file")]
    )


def _select_latest(loads: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` from each load's latest record, pruning the rest before the shuffle."""
    keyed_loads = loads.filter(is_filled("loadconfirmationnumber"))
    records = keyed_loads.select(load_key(), "processed_at", "source_file", *columns)
    return latest_per_load(records).drop("processed_at")


def _pay() -> Column:
    return parse_stored_pay("totalcarrierpay").alias("pay")


def current_loads(loads: DataFrame) -> DataFrame:
    """Return one typed row per load number.

    The origin is the first pickup slot and the destination is the last populated delivery slot.
    """
    deliveries = col("deliveries")
    last_delivery = try_element_at(deliveries, lit(-1))
    return _select_latest(
        loads.withColumn("deliveries", populated_slots(kinds=["delivery"])),
        "source",
        trim_to_null("carrier_mc").alias("carrier_mc"),
        _pay(),
        (size(populated_slots(kinds=["pickup"])) + size(deliveries)).alias("stops"),
        upper(trim_to_null("pickup_state_1")).alias("origin_state"),
        trim_to_null("pickup_zipcode_1").alias("origin_zip"),
        parse_stored_time("pickup_start_datetime_1").alias("pickup_at"),
        upper(trim_to_null(last_delivery["state"])).alias("dest_state"),
        trim_to_null(last_delivery["zipcode"]).alias("dest_zip"),
        parse_stored_time(last_delivery["start_datetime"]).alias("delivery_at"),
    )


def load_stops(loads: DataFrame) -> DataFrame:
    """Return one typed row per stop of each current load: pickups, then deliveries, each by slot.

    Stop fields are shuffled as flat columns so that Spark can prune the unused ones. The route
    array holds only the populated positions in ``ROUTE_ORDER``.
    """

    def parse_stop_column(name: str) -> Column:
        value = empty_to_null(name)
        return (parse_stored_time(value) if "datetime" in name else value).alias(name)

    def get_route_position(stop: Column) -> Column:
        return stop["slot"] + when(stop["kind"] == "pickup", 0).otherwise(
            len(STOP_SLOTS)
        )

    def get_at_position(values: Iterable[Column | str]) -> Column:
        return element_at(array(*values), col("place"))

    def get_stop_value(field: str) -> Column:
        return get_at_position(
            stop_field(kind, field, slot) for kind, slot in ROUTE_ORDER
        )

    route = transform(populated_slots(), get_route_position).alias("route")
    return (
        _select_latest(loads, route, *map(parse_stop_column, STOP_COLUMNS))
        .selectExpr("*", "posexplode(route) AS (n, place)")
        .select(
            "load_key",
            expr("n + 1 AS stop_no"),
            get_at_position(lit(kind) for kind, _ in ROUTE_ORDER).alias("kind"),
            get_at_position(lit(slot) for _, slot in ROUTE_ORDER).alias("slot"),
            upper(trim_to_null(get_stop_value("customer"))).alias("customer"),
            trim_to_null(get_stop_value("address")).alias("address"),
            upper(trim_to_null(get_stop_value("city"))).alias("city"),
            upper(trim_to_null(get_stop_value("state"))).alias("state"),
            trim_to_null(get_stop_value("zipcode")).alias("zipcode"),
            get_stop_value("start_datetime").alias("start_at"),
            get_stop_value("end_datetime").alias("end_at"),
        )
    )


def route_lengths(
    loads: DataFrame, zip_places: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return each current load's distances, ``pay``, ``stops``, ``placed`` and extra ``columns``.

    ``placed`` counts the geocoded stops, those whose ZIP code has coordinates. ``placed_miles`` is
    the length of the route through those stops, or null if there are fewer than two.
    ``direct_miles`` is the distance from the first geocoded stop to the last.
    """
    coordinates = zip_places.dropna(subset=["latitude", "longitude"]).selectExpr(
        "zipcode",
        "struct(radians(latitude) AS lat, radians(longitude) AS lon) AS point",
    )
    zipcodes = transform(populated_slots(), lambda stop: trimmed(stop["zipcode"]))
    routes = _select_latest(loads, _pay(), *columns, zipcodes.alias("zipcodes")).drop(
        "source_file"
    )
    load_columns = routes.drop("zipcodes").columns
    stops = routes.selectExpr(
        *load_columns,
        "size(zipcodes) AS stops",
        "posexplode_outer(zipcodes) AS (n, zipcode)"
    )
    route_window = Window.partitionBy("load_key").orderBy(isnull("point"), "n")
    return (
        lookup_join(stops, broadcast_if_small(coordinates), ["zipcode"])
        .withColumn("previous", lag("point").over(route_window))
        .withColumn("origin", first("point").over(route_window))
        .groupBy(*load_columns, "stops")
        .agg(
            count("point").alias("placed"),
            F.sum(great_circle_miles("previous", "point")).alias("placed_miles"),
            max_by(
                great_circle_miles("origin", "point"), expr("nvl2(point, n, NULL)")
            ).alias("direct_miles"),
        )
    )


def rate_per_mile(loads: DataFrame, zip_places: DataFrame) -> DataFrame:
    """Return each load's route length and pay per mile, both null unless every stop is geocoded."""
    return (
        route_lengths(loads, zip_places)
        .selectExpr(
            "load_key",
            "stops",
            "pay",
            "if(placed = stops, placed_miles, NULL) AS miles",
        )
        .withColumn("pay_per_mile", expr("if(miles >= 1, double(pay) / miles, NULL)"))
    )
