"""Jobs that validate and correct a loads table against ground truth records."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from haulsheet.jobs.reporting import GateFailed, log, log_rows
from haulsheet.operators import corrections
from haulsheet.operators.validation import (
    failed_fields,
    filter_failures,
    pair_with_targets,
    validation_report,
)
from haulsheet.schema import TRUTH_FIELDS
from haulsheet.sources.tables import DEFAULT_FORMAT, write_table
from haulsheet.sources.workspace import materialize_with, store


class ValidationRun(NamedTuple):
    """``report`` has a row for every field of every truth record, and ``pairs`` one per record."""

    report: DataFrame
    pairs: DataFrame
    failed_fields: int
    missing_records: int


def require_no_failures(failure_count: int) -> None:
    """Raise if any field is missing or differs from the ground truth."""
    if failure_count:
        raise GateFailed(f"{failure_count} fields differ from the truth records")
    log.info("Every field equals its truth record")


def validate(
    truth: DataFrame, loads: DataFrame, fields: Sequence[str] = TRUTH_FIELDS
) -> ValidationRun:
    """Join the ground truth to the loads once, then report all comparisons and the failures."""
    pairs, totals = materialize_with(
        pair_with_targets(truth, loads, fields),
        records=count("*"),
        missing=expr("count_if(actual IS NULL)"),
        failed=coalesce(F.sum(failed_fields(fields)), lit(0)),
    )
    report = validation_report(pairs, fields)
    log_rows("Compared fields", report, totals["records"] * len(fields), logging.INFO)
    log_rows("Failed fields", filter_failures(report), totals["failed"], logging.ERROR)
    return ValidationRun(report, pairs, totals["failed"], totals["missing"])


def correct(
    loads: DataFrame,
    truth: DataFrame,
    loads_table: str,
    audit_table: str,
    table_format: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Write the loads with ground truth corrections applied, plus an audit trail of every change.

    Returns each record's ``truth_id``, its ``corrected_fields``, and their old and new values.
    """
    annotated_loads = store(corrections.with_corrections(loads, truth))
    record_count = write_table(
        corrections.corrected_loads(annotated_loads), loads_table, table_format
    )
    change_count = write_table(
        corrections.audit_trail(annotated_loads), audit_table, table_format
    )
    log.info("Wrote %d records to %s", record_count, loads_table)
    log.info("Wrote %d changes to %s", change_count, audit_table)
    return annotated_loads.selectExpr(
        "source_file",
        "truth_id",
        "corrections.field AS corrected_fields",
        "corrections.old_value AS old_values",
        "corrections.new_value AS new_values",
    )
