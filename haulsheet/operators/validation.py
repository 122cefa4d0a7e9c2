"""Field-level validation of the loads table against ground truth records.

Values are normalized before comparison: trimmed, lower-cased, and with blanks treated as null. A
truth record's target is the stored record with the same load number, with ties broken by lowest
file name. ``pair_with_targets`` performs this join, and every report is derived from its output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    levenshtein,
    lit,
    lower,
    size,
    transform,
    when,
)

from haulsheet.functions.expressions import array_of, name_at
from haulsheet.functions.paths import TEXT_FOLDER, source_folder, source_of, url_encoded
from haulsheet.functions.records import differing_fields, load_key
from haulsheet.functions.text import alphanumerics, folded, null_to_empty
from haulsheet.operators.skew import first_per_key, lookup_join
from haulsheet.schema import TRUTH_FIELDS
from haulsheet.sources.tables import as_strings

NUMBER = "loadconfirmationnumber"


def normalize_strings(df: DataFrame) -> DataFrame:
    """Normalize all string columns for comparison, leaving other types unchanged."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    exprs = {name: f"_folded[{n}]" for n, name in enumerate(string_cols)}
    return df.withColumn(
        "_folded", transform(array_of(string_cols), folded)
    ).selectExpr(
        *(f"{exprs.get(name, f'`{name}`')} AS `{name}`" for name in df.columns)
    )


def filter_truth_by_source(
    truth: DataFrame, source: str, keep_unplaced: bool = False
) -> DataFrame:
    """Keep truth records for files in a source's text folder, and optionally those with no source."""
    path = null_to_empty(folded("source_file"))
    in_source = path.startswith(
        lower(url_encoded(lit(source_folder(TEXT_FOLDER, source))))
    )
    return truth.filter(
        in_source | (source_of(path) == "") if keep_unplaced else in_source
    )


def expected_records(
    truth: DataFrame, fields: Sequence[str] = TRUTH_FIELDS
) -> DataFrame:
    """Select ``truth_id, load_key`` and the raw field values as the array ``expected``."""
    conformed = as_strings(
        truth, list(dict.fromkeys([*fields, NUMBER])), keep=["truth_id"]
    )
    return conformed.select("truth_id", load_key(), array_of(fields).alias("expected"))


def actual_records(loads: DataFrame, fields: Sequence[str] = TRUTH_FIELDS) -> DataFrame:
    """Select ``load_key, target_file, source`` and raw values as ``actual``, null where missing."""
    conformed = as_strings(
        loads, list(dict.fromkeys([*fields, NUMBER, "source_file", "source"]))
    )
    return conformed.select(
        load_key(),
        col("source_file").alias("target_file"),
        "source",
        array_of(fields).alias("actual"),
    )


def filter_by_load_key(
    df: DataFrame, lookup: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose ``load_key`` is in ``lookup``, or with ``left_anti``, those where it is not."""
    return lookup_join(
        df, lookup.select("load_key").distinct().dropna(), ["load_key"], how
    )


def pair_with_targets(
    truth: DataFrame, loads: DataFrame, fields: Sequence[str] = TRUTH_FIELDS
) -> DataFrame:
    """Left join each truth record to its target. ``actual`` is null if there is no target.

    Few loads have a truth record, so the rest are filtered out before deduplicating by key.
    """
    expected = expected_records(truth, fields)
    matched = filter_by_load_key(actual_records(loads, fields), expected)
    return lookup_join(
        expected, first_per_key(matched, ["load_key"], ["target_file"]), ["load_key"]
    )


def compare_fields(pairs: DataFrame, fields: Sequence[str] = TRUTH_FIELDS) -> DataFrame:
    """Return ``status``, raw ``keyed`` and normalized ``expected, actual`` per pair and field."""
    status = """
        CASE WHEN NOT found THEN 'missing_record'
             WHEN expected <=> actual THEN 'match'
             ELSE 'mismatch' END
    """
    id_cols = ["truth_id", "load_key", "source", "found"]
    return (
        pairs.withColumn("found", isnotnull("actual"))
        .selectExpr(
            *id_cols,
            "posexplode(arrays_zip(expected, nvl(actual, array()))) AS (n, pair)",
        )
        .withColumn("pair", col("pair").cast("struct<keyed: string, stored: string>"))
        .select(
            *id_cols,
            name_at(fields, col("n")).alias("field"),
            "pair.keyed",
            folded("pair.keyed").alias("expected"),
            folded("pair.stored").alias("actual"),
        )
        .withColumn("status", expr(status))
    )


def validation_report(
    pairs: DataFrame, fields: Sequence[str] = TRUTH_FIELDS
) -> DataFrame:
    """Report each field's status with its raw expected value and normalized actual value."""
    return compare_fields(pairs, fields).selectExpr(
        "truth_id", "field", "load_key", "status", "keyed AS expected", "actual"
    )


def filter_failures(report: DataFrame) -> DataFrame:
    """Return the field-level or record-level validation results that did not match."""
    return report.filter("status != 'match'")


def failed_fields(fields: Sequence[str] = TRUTH_FIELDS) -> Column:
    """Count the mismatched fields in a pair. If the target is missing, all fields count as failed."""
    mismatch_count = size(differing_fields(col("expected"), col("actual"), fields))
    return when(isnull("actual"), len(fields)).otherwise(mismatch_count)


def validate_pairs(pairs: DataFrame, fields: Sequence[str] = TRUTH_FIELDS) -> DataFrame:
    """Return ``truth_id, target_file, status, failed_fields`` for each pair."""
    status = """
        CASE WHEN actual IS NULL THEN 'missing_record'
             WHEN failed_fields = 0 THEN 'match'
             ELSE 'mismatch' END AS status
    """
    with_counts = pairs.withColumn("failed_fields", failed_fields(fields))
    return with_counts.selectExpr("truth_id", "target_file", status, "failed_fields")


def validation_gate(
    pairs: DataFrame, fields: Sequence[str] = TRUTH_FIELDS
) -> DataFrame:
    """Summarize validation in one row of totals. ``passed`` is true only if no field failed."""
    return (
        validate_pairs(pairs, fields)
        .agg(
            count("*").alias("records"),
            expr("count_if(status = 'missing_record') AS missing_records"),
            expr("count_if(status = 'mismatch') AS mismatched_records"),
            expr("coalesce(sum(failed_fields), 0) AS failed_fields"),
        )
        .selectExpr(
            "records",
            "missing_records",
            "mismatched_records",
            f"{len(fields)} * records - failed_fields AS matched_fields",
            f"failed_fields - {len(fields)} * missing_records AS mismatched_fields",
            "failed_fields",
            "failed_fields = 0 AS passed",
        )
    )


def field_accuracy(pairs: DataFrame) -> DataFrame:
    """Compute extraction precision and recall per source and field, over records with a target."""
    return (
        compare_fields(pairs)
        .filter("found")
        .groupBy("source", "field")
        .agg(
            expr("count_if(expected = actual) AS correct"),
            expr("count_if(expected != actual) AS wrong"),
            expr("count_if(expected IS NOT NULL AND actual IS NULL) AS missed"),
            expr("count_if(expected IS NULL AND actual IS NOT NULL) AS spurious"),
            expr("count_if(expected IS NULL AND actual IS NULL) AS both_blank"),
        )
        .selectExpr(
            "*",
            "try_divide(correct, correct + wrong + spurious) AS precision",
            "try_divide(correct, correct + wrong + missed) AS recall",
        )
    )


def _likely_cause(expected: Column, actual: Column, edit_distance: Column) -> Column:
    return (
        when(isnull(actual), "missed")
        .when(isnull(expected), "spurious")
        .when(alphanumerics(expected) == alphanumerics(actual), "punctuation")
        .when(expected.startswith(actual), "truncated")
        .when(actual.startswith(expected), "overrun")
        .when(edit_distance <= 2, "typo")
        .otherwise("other")
    )


def mismatch_causes(pairs: DataFrame) -> DataFrame:
    """Report each mismatch's edit distance and likely cause to help debug the extraction rules."""
    expected = col("expected")
    actual = col("actual")
    return (
        compare_fields(pairs)
        .filter("status = 'mismatch'")
        .select("truth_id", "field", "expected", "actual")
        .withColumn(
            "edit_distance", levenshtein(null_to_empty(expected), null_to_empty(actual))
        )
        .withColumn("cause", _likely_cause(expected, actual, col("edit_distance")))
    )
