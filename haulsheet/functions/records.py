"""Column expressions for the loads table, in which every field is stored as a string."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    concat_ws,
    equal_null,
    expr,
    get,
    lit,
    lower,
    regexp_like,
    transform,
    when,
)

from haulsheet.functions.expressions import name_at
from haulsheet.functions.text import trim_to_null, folded, trimmed
from haulsheet.schema import STOP_KINDS, STOP_PARTS, STOP_SLOTS, stop_field

WELL_FORMED_PAY = r"(?U)\A\s*[0-9]{1,16}\.[0-9]{2}\s*\z"


def load_key() -> Column:
    """Return the join key: the trimmed, lowercased load number, or null if it is blank."""
    return lower(trim_to_null("loadconfirmationnumber")).alias("load_key")


def parse_stored_pay(value: Column | str) -> Column:
    """Parse an amount as ``decimal(18,2)``; null unless it is digits with two decimal places."""
    is_well_formed = regexp_like(value, lit(WELL_FORMED_PAY))
    return when(is_well_formed, trimmed(value).try_cast("decimal(18,2)"))


def differing_fields(left: Column, right: Column, field_names: Sequence[str]) -> Column:
    """Return the names of the fields that differ between two value arrays after normalization.

    Most raw values are already equal, in which case normalization is skipped.
    """

    def name_if_different(left_value: Column, index: Column) -> Column:
        right_value = get(right, index)
        is_equal = equal_null(left_value, right_value) | equal_null(
            folded(left_value), folded(right_value)
        )
        return when(~is_equal, name_at(field_names, index))

    return array_compact(transform(left, name_if_different))


def populated_slots(
    fields: Sequence[str] = STOP_PARTS, kinds: Sequence[str] = STOP_KINDS
) -> Column:
    """Return ``struct(kind, slot, *fields)`` for each slot with a non-blank field, in route order."""

    def slot_sql(kind: str, slot: int) -> str:
        values = ", ".join(
            f"{stop_field(kind, field, slot)} AS {field}" for field in fields
        )
        return f"struct('{kind}' AS kind, {slot} AS slot, {values})"

    slots = ", ".join(slot_sql(kind, slot) for kind in kinds for slot in STOP_SLOTS)
    return F.filter(
        expr(f"array({slots})"),
        lambda stop: concat_ws("", *(stop[field] for field in fields)).rlike(r"(?U)\S"),
    )
