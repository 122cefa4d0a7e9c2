"""Parsing and formatting of appointment and processing timestamps.

Appointments are local wall-clock times at the dock. They stay ``timestamp_ntz`` throughout, so
they are unaffected by the session time zone and daylight saving time.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    expr,
    lit,
    regexp_like,
    regexp_replace,
    replace,
    timestamp_add,
    when,
)

from haulsheet.functions.expressions import bind
from haulsheet.functions.text import trimmed

_YEAR = "(?!0000)[0-9]{4}"
_MINUTES_SECONDS = "(?::[0-5]?[0-9]){1,2}"

# Confirmation format: month/day/year, then a 24-hour time or a 12-hour time with AM or PM.
_PRINTED_TIME_PATTERN = (
    rf"(?i)\A([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR}) "
    rf"(?:((?:[01]?[0-9]|2[0-3]){_MINUTES_SECONDS})|((?:0?[1-9]|1[0-2]){_MINUTES_SECONDS}) [AP]M)\z"
)

# Loads table format: yyyy-MM-ddTHH:mm:ss.
_STORED_TIME_PATTERN = rf"(?U)\A\s*{_YEAR}(?:-[0-9][0-9]){{2}}T(?:[01][0-9]|2[0-3])(?::[0-5][0-9]){{2}}\s*\z"


def printed_time(date: Column, time: Column) -> Column:
    """Parse a document's date and time as ``timestamp_ntz``, or null if either is invalid."""

    def parse(datetime_str: Column) -> Column:
        parsed = regexp_replace(
            datetime_str, _PRINTED_TIME_PATTERN, "$3-$1-$2 $4$5"
        ).try_cast("timestamp_ntz")
        hour_offset = (
            when(datetime_str.ilike("% AM") & datetime_str.contains(" 12:"), -12)
            .when(datetime_str.ilike("% PM") & ~datetime_str.contains(" 12:"), 12)
            .otherwise(0)
        )
        return when(
            datetime_str.rlike(_PRINTED_TIME_PATTERN),
            timestamp_add("HOUR", hour_offset, parsed),
        )

    return bind(concat_ws(" ", date, time), parse)


def combine_datetime(date: Column, time: Column) -> Column:
    """Format a date and time as ``yyyy-MM-ddTHH:mm:ss``, or ``''`` if either is invalid."""
    formatted = replace(printed_time(date, time).cast("string"), lit(" "), lit("T"))
    return coalesce(formatted, lit(""))


def parse_stored_time(value: Column | str) -> Column:
    """Parse a loads table timestamp as ``timestamp_ntz``, or null if malformed or invalid."""
    return when(
        regexp_like(value, lit(_STORED_TIME_PATTERN)),
        trimmed(value).try_cast("timestamp_ntz"),
    )


def wall_clock_seconds(time: str) -> Column:
    """Convert a ``timestamp_ntz`` column to seconds since 0001-01-01.

    Uses subtraction because ``timestampdiff`` would first convert to the session time zone.
    """
    return expr(f"bigint({time} - TIMESTAMP_NTZ '0001-01-01 00:00:00')")


def stamp_processed_at(now: datetime | None = None) -> Column:
    """Return the UTC processing time as a literal, so retried tasks write the same value."""
    processed_at = (now or datetime.now(UTC)).astimezone(UTC)
    return lit(processed_at.replace(tzinfo=None).isoformat(timespec="seconds"))
