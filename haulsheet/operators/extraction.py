"""From converted documents to records.

A document is a row with ``source_file`` and ``text``. Everything here is a projection of native
expressions, so a large input is extracted in the stage that scans it, without a shuffle.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    expr,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from haulsheet.functions import fields
from haulsheet.functions.expressions import bind, pushdown_barrier
from haulsheet.functions.segments import pieces, stop_slots
from haulsheet.functions.text import NORMALIZATION_STEPS, normalize_text, null_to_empty
from haulsheet.functions.times import stamp_processed_at
from haulsheet.operators.skew import broadcast_if_small, lookup_join
from haulsheet.schema import (
    CARRIER_PARTS,
    LOAD_COLUMNS,
    ROUTE_ORDER,
    STOP_KINDS,
    STOP_PARTS,
    STOP_SLOTS,
    stop_field,
)

STOP_KEY = ("source_file", "kind", "position")

_ADDRESS_COLUMNS = ("broker_address", "broker_city", "broker_state", "broker_zipcode")
_CARRIER_COLUMNS = tuple(f"carrier_{part}" for part in CARRIER_PARTS)


def _unpack_array(array: str, names: tuple[str, ...]) -> dict[str, str]:
    """For each name, the SQL that selects its element of the array, ``''`` if there is none."""
    return {
        name: f"coalesce(get({array}, {n}), '') AS {name}"
        for n, name in enumerate(names)
    }


def with_normalized(documents: DataFrame) -> DataFrame:
    """Add ``normalized``, the cleaned text that all fields are read from."""
    return documents.withColumn(
        "normalized", pushdown_barrier(normalize_text(col("text")))
    )


def normalization_trace(documents: DataFrame) -> DataFrame:
    """The text after each clean-up step, to see which step made a field unreadable."""
    trace = documents.select("source_file", "text")
    before = null_to_empty("text")
    for step in NORMALIZATION_STEPS:
        trace = trace.withColumn(step.__name__, pushdown_barrier(step(before)))
        before = col(step.__name__)
    return trace.drop("text")


def _with_section(normalized: DataFrame) -> DataFrame:
    return normalized.withColumn(
        "section", pushdown_barrier(fields.extract_invoice_section(col("normalized")))
    )


def _with_broker_contacts(sections: DataFrame, brokers: DataFrame) -> DataFrame:
    section = col("section")
    known = broadcast_if_small(
        brokers.selectExpr("source", "broker_name AS known_name")
    )
    contacts = sections.withColumns(
        {
            "broker_phone": fields.extract_phone_number(section, "Tel"),
            "broker_fax": fields.extract_phone_number(section, "Fax"),
            "broker_email": fields.extract_emails(section),
        }
    )
    return lookup_join(contacts, known, ["source"]).withColumn(
        "broker_name", fields.broker_name(section, col("known_name"))
    )


def invoice_sections(documents: DataFrame) -> DataFrame:
    """The part of each document that the broker's fields are read from."""
    return _with_section(with_normalized(documents)).select("source_file", "section")


def broker_contacts(documents: DataFrame, brokers: DataFrame) -> DataFrame:
    """The broker's name, phone, fax and emails; ``brokers`` holds each source's company name."""
    return _with_broker_contacts(
        _with_section(with_normalized(documents)), brokers
    ).select("source_file", "broker_name", "broker_phone", "broker_fax", "broker_email")


def broker_addresses(documents: DataFrame) -> DataFrame:
    """The broker's street, city, state and ZIP code, all or none."""
    return (
        invoice_sections(documents)
        .withColumn("address", fields.extract_postal_address(col("section")))
        .selectExpr("source_file", *_unpack_array("address", _ADDRESS_COLUMNS).values())
    )


def number_and_pay(text: Column) -> dict[str, Column]:
    """The two header columns, read from normalized text."""
    return {
        "loadConfirmationNumber": fields.extract_load_number(text),
        "totalCarrierPay": fields.total_pay(text),
    }


def with_number_and_pay(documents: DataFrame) -> DataFrame:
    """Add ``normalized``, ``loadConfirmationNumber`` and ``totalCarrierPay``."""
    return with_normalized(documents).withColumns(number_and_pay(col("normalized")))


def carrier_details(documents: DataFrame) -> DataFrame:
    """The nine carrier fields, all or none."""
    return (
        with_normalized(documents)
        .withColumn("carrier", fields.extract_carrier_fields(col("normalized")))
        .selectExpr("source_file", *_unpack_array("carrier", _CARRIER_COLUMNS).values())
    )


def split_bundles(documents: DataFrame) -> DataFrame:
    """One row per confirmation in a file, with its own load number and pay."""
    return (
        with_normalized(documents)
        .withColumn(
            "all_pieces",
            pushdown_barrier(pieces(col("normalized"), fields.TRIP_MARKER)),
        )
        .selectExpr("source_file", "all_pieces", "size(all_pieces) AS pieces")
        .selectExpr("source_file", "pieces", "posexplode(all_pieces)")
        .selectExpr("source_file", "pos + 1 AS piece_no", "pieces", "col AS piece_text")
        .withColumns(number_and_pay(col("piece_text")))
    )


def stop_blocks(documents: DataFrame) -> DataFrame:
    """One row per stop, however many: ``source_file, kind, position, numbered, block``."""

    def rows_of(kind: str) -> Column:
        return bind(
            fields.extract_stop_blocks(col("normalized"), kind),
            lambda found: transform(
                found["blocks"],
                lambda block, index: struct(
                    lit(kind).alias("kind"),
                    (index + 1).alias("position"),
                    found["numbered"].alias("numbered"),
                    block.alias("block"),
                ),
            ),
        )

    stops = concat(*map(rows_of, STOP_KINDS))
    return with_normalized(documents).select("source_file", inline(stops))


def _parse_by_kind(read: Callable[[Column, str], Column]) -> Column:
    """Read each row's block by the rule for its kind of stop."""
    block = col("block")
    pickup = col("kind") == "pickup"
    return when(pickup, read(block, "pickup")).otherwise(read(block, "delivery"))


def stop_places(blocks: DataFrame) -> DataFrame:
    """The customer, city, state and ZIP code of each stop block."""
    return blocks.withColumn(
        "place", fields.extract_stop_city_state(col("block"))
    ).select(
        *STOP_KEY,
        _parse_by_kind(fields.stop_customer).alias("customer"),
        *map(expr, _unpack_array("place", ("city", "state")).values()),
        fields.stop_zip(col("block")).alias("zipcode"),
    )


def stop_addresses(blocks: DataFrame) -> DataFrame:
    """The street of each stop block."""
    return blocks.select(
        *STOP_KEY, _parse_by_kind(fields.stop_address).alias("address")
    )


def stop_windows(blocks: DataFrame) -> DataFrame:
    """The appointment of each stop block, as the loads table stores it."""
    return blocks.withColumn("times", _parse_by_kind(fields.stop_window)).selectExpr(
        *STOP_KEY, *_unpack_array("times", ("start_datetime", "end_datetime")).values()
    )


def recovered_windows(blocks: DataFrame) -> DataFrame:
    """The appointment as real times: AM and PM count, and an overnight window ends a day later."""
    return (
        blocks.withColumn("times", _parse_by_kind(fields.stop_times))
        .selectExpr(*STOP_KEY, "get(times, 0) AS start_at", "get(times, 1) AS end_at")
        .withColumn("overnight", expr("coalesce(end_at < start_at, false)"))
        .withColumn("end_at", expr("if(overnight, end_at + INTERVAL 1 DAY, end_at)"))
    )


def dropped_stops(documents: DataFrame) -> DataFrame:
    """Documents with more numbered stops of a kind than slots, and the ZIP codes that are lost."""
    slots, text = len(STOP_SLOTS), col("normalized")
    kinds = [
        struct(
            lit(kind).alias("kind"),
            fields.extract_numbered_stops(text, kind).alias("blocks"),
        )
        for kind in STOP_KINDS
    ]
    beyond = F.slice("blocks", slots + 1, size("blocks"))
    return (
        with_normalized(documents)
        .select("source_file", "normalized", inline(F.array(*kinds)))
        .filter(f"size(blocks) > {slots}")
        .select(
            "source_file",
            "kind",
            fields.extract_load_number(text).alias("loadConfirmationNumber"),
            size("blocks").alias("stops"),
            transform(beyond, fields.stop_zip).alias("dropped_zipcodes"),
        )
    )


def _stop_slot_values(text: Column, kind: str) -> Column:
    """For each slot that the text fills, the stop's values in the order of ``STOP_PARTS``."""

    def values(block: Column) -> Column:
        return concat(
            F.array(
                fields.stop_customer(block, kind), fields.stop_address(block, kind)
            ),
            fields.extract_stop_city_state(block),
            F.array(fields.stop_zip(block)),
            fields.stop_window(block, kind),
        )

    blocks = fields.extract_stop_blocks(text, kind)["blocks"]
    return transform(stop_slots(blocks, len(STOP_SLOTS)), values)


def with_load_fields(documents: DataFrame, brokers: DataFrame) -> DataFrame:
    """Add the 61 load fields to documents that have ``normalized`` text and a ``source``."""
    text = col("normalized")
    parts = _with_section(documents).withColumns(
        {
            **number_and_pay(text),
            "_address": fields.extract_postal_address(col("section")),
            "_carrier": fields.extract_carrier_fields(text),
            **{f"_{kind}": _stop_slot_values(text, kind) for kind in STOP_KINDS},
        }
    )
    unpacked = _unpack_array("_address", _ADDRESS_COLUMNS) | _unpack_array(
        "_carrier", _CARRIER_COLUMNS
    )
    for kind, slot in ROUTE_ORDER:
        names = tuple(stop_field(kind, part, slot) for part in STOP_PARTS)
        unpacked |= _unpack_array(f"get(_{kind}, {slot - 1})", names)
    # Behind the join, unpacking makes a generated method too long for the JVM to compile.
    flat = parts.selectExpr("*", *unpacked.values())
    return _with_broker_contacts(flat, brokers).selectExpr(
        *(f"`{name}`" for name in documents.columns), *LOAD_COLUMNS
    )


def loads_table(
    documents: DataFrame, brokers: DataFrame, now: datetime | None = None
) -> DataFrame:
    """One all-string record per document: ``source_file``, 61 fields and ``processed_at``."""
    normalized = with_normalized(documents).select(
        "source_file", "source", "normalized"
    )
    records = with_load_fields(normalized, brokers).drop("source", "normalized")
    return records.withColumn("processed_at", stamp_processed_at(now))


def quarantine_reasons() -> Column:
    """Why a row of ``with_load_fields`` is not usable; an empty array if it is."""
    required = {
        "no_load_number": ["loadConfirmationNumber"],
        "no_pay": ["totalCarrierPay"],
        "no_carrier": ["carrier_mc"],
        **{
            f"no_{kind}": [stop_field(kind, "city", n) for n in STOP_SLOTS]
            for kind in STOP_KINDS
        },
    }
    lacking = F.array(
        *(when(concat(*names) == "", why) for why, names in required.items())
    )
    return when(col("normalized") == "", lit(["empty_text"])).otherwise(
        array_compact(lacking)
    )
