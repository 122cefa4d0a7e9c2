"""Geographic distance calculations."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_MILES = 3958.8


def great_circle_miles(start: str, end: str) -> Column:
    """Return the distance in miles between two ``struct(lat, lon)`` columns given in radians.

    The result is null if either is null. The haversine formula gives exactly 0 for equal points.
    """
    haversine = f"""
        pow(sin(({end}.lat - {start}.lat) / 2), 2)
        + cos({start}.lat) * cos({end}.lat) * pow(sin(({end}.lon - {start}.lon) / 2), 2)
    """
    angle = f"2 * asin(sqrt(least(1D, {haversine})))"
    return expr(
        f"if({start} IS NULL OR {end} IS NULL, NULL, {EARTH_RADIUS_MILES}D * {angle})"
    )
