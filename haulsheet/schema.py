"""Column names and declared schemas of the tables that the jobs read and write."""

from collections.abc import Iterable

STOP_KINDS = ("pickup", "delivery")
STOP_SLOTS = (1, 2, 3)
ROUTE_ORDER = tuple((kind, slot) for kind in STOP_KINDS for slot in STOP_SLOTS)
STOP_PARTS = (
    "customer",
    "address",
    "city",
    "state",
    "zipcode",
    "start_datetime",
    "end_datetime",
)
BROKER_PARTS = ("name", "phone", "fax", "address", "city", "state", "zipcode", "email")
CARRIER_PARTS = (
    "name",
    "mc",
    "address",
    "city",
    "state",
    "zipcode",
    "phone",
    "fax",
    "contact",
)


def stop_field(kind: str, part: str, slot: int) -> str:
    """Return the column name for a stop attribute, such as ``pickup_city_1``."""
    return f"{kind}_{part}_{slot}"


def string_schema(column_names: Iterable[str]) -> str:
    """Build a DDL schema that declares each column as a string."""
    return ", ".join(f"`{name}` string" for name in column_names)


HEADER_COLUMNS = (
    *(f"broker_{part}" for part in BROKER_PARTS),
    "loadConfirmationNumber",
    "totalCarrierPay",
    *(f"carrier_{part}" for part in CARRIER_PARTS),
)
STOP_COLUMNS = {
    stop_field(kind, part, slot): (kind, part, slot)
    for kind in STOP_KINDS
    for part in STOP_PARTS
    for slot in STOP_SLOTS
}

# The 61 extracted fields, in their original case for the loads table and lowercased for reports.
LOAD_COLUMNS = (*HEADER_COLUMNS, *STOP_COLUMNS)
LOAD_FIELDS = tuple(name.lower() for name in LOAD_COLUMNS)
LOADS_TABLE_COLUMNS = ("source_file", *LOAD_COLUMNS, "processed_at")

# The 41 fields of a ground truth record, entered manually from the original document.
KEYED_STOPS = (("pickup", 1), ("delivery", 1), ("delivery", 2))
KEYED_FIELDS = (
    *(name.lower() for name in HEADER_COLUMNS),
    *(
        name
        for name, (kind, _, slot) in STOP_COLUMNS.items()
        if (kind, slot) in KEYED_STOPS
    ),
)
TRUTH_FIELDS = ("source_file", *KEYED_FIELDS)

_FILES_SCHEMA = "path string, source string, modificationtime timestamp, length bigint, content binary"

TABLE_SCHEMAS = {
    "pdf_files": _FILES_SCHEMA,
    "text_files": _FILES_SCHEMA,
    "pdf_pages": "path string, page_no int, page_count int, decoded_at timestamp, page_text string",
    "load_texts": "source_file string, source string, modificationtime timestamp, text string",
    "stored_loads": string_schema(
        ("source_file", *LOAD_FIELDS, "processed_at", "source")
    ),
    "keyed_loads": f"truth_id bigint, {string_schema(TRUTH_FIELDS)}, keyed_at timestamp",
    "carriers": string_schema(
        f"carrier_{part}"
        for part in ("mc", "name", "address", "city", "state", "zipcode", "phone")
    ),
    "brokers": "source string, broker_name string",
    "field_rules": f"rule_id bigint, {string_schema(('source', 'field_name', 'label', 'value_kind'))}",
    "zip_places": "zipcode string, city string, state string, latitude double, longitude double",
}
