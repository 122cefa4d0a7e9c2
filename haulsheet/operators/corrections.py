"""Override extracted values with manually entered corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    equal_null,
    inline,
    isnotnull,
    map_from_arrays,
    nvl,
    sort_array,
    struct,
    transform,
    when,
)

from haulsheet.functions.expressions import array_of, name_at
from haulsheet.functions.text import folded, null_to_empty, trimmed
from haulsheet.operators.skew import first_per_key, lookup_join
from haulsheet.schema import KEYED_FIELDS


def with_corrections(loads: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Deduplicate loads by file and add each file's latest ``truth_id`` and its ``corrections``.

    A correction is a ``field, old_value, new_value`` struct for values that differ after
    normalization. The join key is the source file, since the load number itself may be wrong.
    """

    def build_correction(new_value: Column, index: Column) -> Column:
        old_value = col("_stored")[index]
        change = struct(
            name_at(KEYED_FIELDS, index).alias("field"),
            old_value.alias("old_value"),
            null_to_empty(trimmed(new_value)).alias("new_value"),
        )
        return when(~equal_null(folded(new_value), folded(old_value)), change)

    truth_records = ground_truth.select(
        folded("source_file").alias("_file"),
        "truth_id",
        "keyed_at",
        array_of(KEYED_FIELDS).alias("_keyed"),
    ).dropna(subset="_file")
    latest_truth = first_per_key(
        truth_records, ["_file"], [desc("keyed_at"), desc("truth_id")]
    )
    latest_loads = first_per_key(loads, ["source_file"], [desc("processed_at")])
    corrections = sort_array(array_compact(transform("_keyed", build_correction)))
    return (
        lookup_join(
            latest_loads.withColumn("_file", folded("source_file")),
            latest_truth,
            ["_file"],
        )
        .withColumn("_stored", when(isnotnull("truth_id"), array_of(KEYED_FIELDS)))
        .select(
            *loads.columns, "truth_id", nvl(corrections, array()).alias("corrections")
        )
    )


def corrected_loads(loads_with_corrections: DataFrame) -> DataFrame:
    """Apply the corrections from ``with_corrections`` to the load records."""
    columns = loads_with_corrections.drop("truth_id", "corrections").columns
    with_overrides = loads_with_corrections.withColumn(
        "_new", map_from_arrays("corrections.field", "corrections.new_value")
    )
    return with_overrides.selectExpr(
        *(
            (
                f"nvl(_new['{name.lower()}'], `{name}`) AS `{name}`"
                if name.lower() in KEYED_FIELDS
                else f"`{name}`"
            )
            for name in columns
        )
    )


def audit_trail(loads_with_corrections: DataFrame) -> DataFrame:
    """Return ``source_file, truth_id, field, old_value, new_value`` for each corrected value."""
    return loads_with_corrections.select(
        "source_file", "truth_id", inline("corrections")
    )
