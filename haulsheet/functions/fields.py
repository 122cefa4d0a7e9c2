"""Column expressions that extract load confirmation fields from normalized text.

Labels are case-insensitive, the first occurrence with a value is used, and missing fields are
``''``. Values are extracted as printed, without correction. Terminators ignore word boundaries, so
the customer ``KANSAS CITY STEEL`` is truncated to ``KANSAS``. The quality reports flag such values.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat,
    lit,
    regexp_replace,
    regexp_substr,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from haulsheet.functions.expressions import bind
from haulsheet.functions.patterns import (
    FLAGS,
    SEPARATORS,
    WORD_CHARS,
    WORD_END,
    WORD_START,
    LabelledField,
    CharRunField,
    all_matches,
    extract_named_groups,
    first_labelled,
    first_match,
    sequence_pattern,
    escape_regex,
    terminator_lookahead,
)
from haulsheet.functions.segments import (
    keyword_blocks,
    numbered_blocks,
    section_between,
)
from haulsheet.functions.text import null_to_empty, trimmed
from haulsheet.functions.times import combine_datetime, printed_time

# Labels, terminators and value patterns for the confirmation form, in table column order.
INVOICE_START_MARKER = "Send Invoice to:"
INVOICE_TERMINATORS = ("Total Carrier Pay", f"Carrier{WORD_END}")
PHONE_NUMBER = r"\(?[0-9]{3}\)?[-\s]?[0-9]{3}[-\s]?[0-9]{4}"
EMAIL_CHAR = f"[{WORD_CHARS}.-]"
HOUSE_NUMBER = r"[0-9]{1,6}\s"
STREET_CHAR = r"[A-Z0-9#.,\s]"
CITY_CHAR = r"[A-Z\s]"
CITY_STATE_ZIP = (
    rf"(?<city>{CITY_CHAR}+),\s*(?<state>[A-Z]{{2}})\s*(?<zipcode>[0-9]{{5}})"
)

TRIP_MARKER = r"Trip\s*#"
LOAD_NUMBER = rf"{TRIP_MARKER}{SEPARATORS}([A-Z0-9-]+)"
TOTAL_PAY = r"Total\s*(?:To|Carrier)\s*Pay[:\s$]*([0-9,]+\.[0-9]{2})"

CONTACT_CHAR = r"[A-Z\s.,()-]"
CONTACT_TERMINATORS = ("Truck VIN Number", "Trailer VIN Number", "Total", "Please Sign")
CARRIER_ITEMS = (
    "Trailer VIN Number",
    CharRunField("name", "Carrier", r"\s+", "[A-Z0-9 &.-]"),
    rf"MC\s*#{SEPARATORS}(?<mc>[0-9]+)",
    CharRunField("address", "Address", SEPARATORS, r"[A-Z0-9\s#.,-]"),
    LabelledField("City", CITY_CHAR, CITY_STATE_ZIP),
    rf"Phone{SEPARATORS}(?<phone>[0-9\s()-]+)",
    rf"Fax{SEPARATORS}(?<fax>[0-9\s()-]*)",
    LabelledField(
        "Contact",
        CONTACT_CHAR,
        f"(?<contact>{CONTACT_CHAR}+?){terminator_lookahead(CONTACT_TERMINATORS)}",
    ),
)

NUMBERED_STOP_TERMINATORS = (
    "Send Invoice",
    "Special Instructions",
    "Total",
    "Please Sign",
)
KEYWORD_STOP_TERMINATORS = ("Pickup", "Delivery", "Send Invoice", "Total")
STOP_LABEL = {"pickup": "Pick(?:up)?", "delivery": "Delivery"}
CUSTOMER_CHAR = "[A-Z0-9 &.-]"
CUSTOMER_TERMINATORS = {
    "pickup": ("Pick[^\n]?Up", "Address", "City", "Zip", "Phone"),
    "delivery": ("Delivery", "Address", "City", "Zip", "Phone"),
}
STOP_ADDRESS_LABEL = r"Address\s*#1"
STOP_ADDRESS_CHAR = r"[A-Z0-9\s.,#-]"
DELIVERY_TIME_TAIL = rf"{WORD_START}Delivery\s*Time\s*[0-9 .,#A-EMPT-]*"
STOP_CITY_STATE = LabelledField(
    "City", CITY_CHAR, rf"(?<place>{CITY_CHAR}++,\s*[A-Z]{{2}})"
)
STOP_ZIP = rf"Zip(?:\s*Code)?{SEPARATORS}([0-9]{{5}})"
STOP_DATE = rf"\s*Date{SEPARATORS}([0-9/]+)"
TIME_OF_DAY = "[0-9:]+"
TIME_WITH_AM_PM = f"{TIME_OF_DAY}(?: [AP]M)?"


def extract_invoice_section(text: Column) -> Column:
    """Extract the invoice section, which identifies the broker."""
    return section_between(text, INVOICE_START_MARKER, INVOICE_TERMINATORS)


def broker_name(section: Column, known_name: Column) -> Column:
    """Extract the known company name as it appears in the section. A trailing dot is optional."""
    name_pattern = escape_regex(regexp_replace(known_name, r"\.\z", ""))
    return null_to_empty(
        regexp_substr(section, concat(lit("(?iu)"), name_pattern, lit(r"\.?")))
    )


def extract_phone_number(section: Column, label: str) -> Column:
    """Extract the ten-digit phone number after ``label``, preserving its formatting."""
    return first_match(section, f"{label}{SEPARATORS}({PHONE_NUMBER})")


def extract_emails(section: Column) -> Column:
    """Extract the distinct email addresses, sorted and joined with ``'; '``."""
    # Anchor at the start of a token or the end of the last match to avoid rescanning long words.
    anchor = rf"(?:\G|(?<!{EMAIL_CHAR}))"
    candidate_lines = array_join(
        F.filter(split(section, "\n"), lambda line: line.contains("@")), "\n"
    )
    emails = all_matches(
        candidate_lines, rf"{anchor}({EMAIL_CHAR}++@{EMAIL_CHAR}+\.[{WORD_CHARS}]+)"
    )
    return array_join(sort_array(array_distinct(emails)), "; ")


def extract_postal_address(section: Column) -> Column:
    """Parse an unlabelled address as ``[street, city, state, zipcode]``, or return an empty array.

    The street is the shortest match that can be followed by a city. An address is contained in one
    run of street characters, and if no ZIP code follows the run's first house number, none follows
    a later one. Each run is therefore tried once, and only the matched span is split into parts.
    """
    span = first_match(
        section,
        rf"(?<!{STREET_CHAR})(?>{STREET_CHAR}*?(?={HOUSE_NUMBER}))"
        rf"({HOUSE_NUMBER}+{STREET_CHAR}+?[A-Z\s],\s*[A-Z]{{2}}\s*[0-9]{{5}})",
    )
    street_pattern = (
        rf"{HOUSE_NUMBER}+{STREET_CHAR}(?:|{STREET_CHAR}+?(?:(?<![A-Z\s])|(?=\s*,)))"
    )
    parts = extract_named_groups(
        span, rf"\A(?<street>{street_pattern})(?:\s*,)?{CITY_STATE_ZIP}"
    )
    return transform(
        parts,
        lambda part, index: trimmed(
            when(index == 0, regexp_replace(part, FLAGS + r"\s+", " ")).otherwise(part)
        ),
    )


def extract_load_number(text: Column) -> Column:
    """Extract the load number: the letters, digits and hyphens after ``Trip #``."""
    return first_match(text, LOAD_NUMBER)


def total_pay(text: Column) -> Column:
    """Extract the total carrier pay and strip commas. Only amounts that include cents match."""
    return replace(first_match(text, TOTAL_PAY), lit(","))


def extract_carrier_fields(text: Column) -> Column:
    """Return the nine carrier values in column order, or an empty array if any item is missing."""
    return transform(
        extract_named_groups(text, sequence_pattern(CARRIER_ITEMS)), trimmed
    )


def extract_numbered_stops(text: Column, kind: str) -> Column:
    """Extract the block after each ``Pickup #n`` or ``Delivery #n`` marker, depending on ``kind``.

    A marker of the other kind does not terminate the block.
    """
    return numbered_blocks(text, kind, NUMBERED_STOP_TERMINATORS)


def extract_stop_blocks(text: Column, kind: str) -> Column:
    """Return ``struct(numbered, blocks)`` for one kind of stop.

    Uses numbered markers if there are any, and falls back to keywords otherwise.
    """

    def with_keyword_fallback(numbered_stops: Column) -> Column:
        is_numbered = size(numbered_stops) > 0
        blocks = when(is_numbered, numbered_stops).otherwise(
            keyword_blocks(text, kind, KEYWORD_STOP_TERMINATORS)
        )
        return struct(is_numbered.alias("numbered"), blocks.alias("blocks"))

    return bind(extract_numbered_stops(text, kind), with_keyword_fallback)


def _extract_labelled_value(block: Column, field: LabelledField) -> Column:
    return first_match(block, rf"\A{first_labelled(field)}")


def stop_customer(block: Column, kind: str) -> Column:
    """Extract the shipper or receiver name, up to the next label."""
    name_pattern = rf"(?<name>{CUSTOMER_CHAR}+?)\s*{terminator_lookahead(CUSTOMER_TERMINATORS[kind])}"
    return trim(
        _extract_labelled_value(
            block, LabelledField("Customer", CUSTOMER_CHAR, name_pattern)
        )
    )


def extract_pickup_address(block: Column) -> Column:
    """Extract the pickup street address, up to the end of the line or the time label."""
    lookahead = terminator_lookahead([r"\n", rf"{STOP_LABEL['pickup']}\s*Time"])
    street_pattern = f"(?<street>{STOP_ADDRESS_CHAR}+?){lookahead}"
    return trimmed(
        _extract_labelled_value(
            block, LabelledField(STOP_ADDRESS_LABEL, STOP_ADDRESS_CHAR, street_pattern)
        )
    )


def extract_delivery_address(block: Column) -> Column:
    """Extract the delivery street address with a greedy match, then strip the time label."""
    raw_address = first_match(
        block, f"{STOP_ADDRESS_LABEL}{SEPARATORS}({STOP_ADDRESS_CHAR}+)"
    )
    return trimmed(regexp_replace(raw_address, FLAGS + DELIVERY_TIME_TAIL, ""))


def stop_address(block: Column, kind: str) -> Column:
    """Extract the street address of a pickup or delivery stop."""
    return (
        extract_pickup_address(block)
        if kind == "pickup"
        else extract_delivery_address(block)
    )


def extract_stop_city_state(block: Column) -> Column:
    """Extract ``[city, state]``, where the state is the two letters after the comma.

    Both values are empty if either is missing.
    """
    return transform(
        F.slice(
            split(
                concat(_extract_labelled_value(block, STOP_CITY_STATE), lit(",")), ","
            ),
            1,
            2,
        ),
        trimmed,
    )


def stop_zip(block: Column) -> Column:
    """Extract the five-digit ZIP code after ``Zip`` or ``Zip Code``."""
    return first_match(block, STOP_ZIP)


def _extract_time_window(
    block: Column, kind: str, time_pattern: str, combine: Callable
) -> Column:
    """Combine the start and end times with the stop date, or return one invalid time if absent."""
    times = split(
        first_match(block, rf"Time{SEPARATORS}({time_pattern}\s*-\s*{time_pattern})"),
        "-",
    )
    return bind(
        first_match(block, STOP_LABEL[kind] + STOP_DATE),
        lambda date: transform(times, lambda time: combine(date, trimmed(time))),
    )


def stop_window(block: Column, kind: str) -> Column:
    """Extract the appointment as ``[start, end]`` strings, using 24-hour times on the stop date."""
    return _extract_time_window(block, kind, TIME_OF_DAY, combine_datetime)


def stop_times(block: Column, kind: str) -> Column:
    """Extract the appointment as ``[start, end]`` timestamps, also accepting AM/PM times."""
    return _extract_time_window(block, kind, TIME_WITH_AM_PM, printed_time)
