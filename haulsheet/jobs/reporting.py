"""Job reporting: report tables, logging helpers and the exception for failed quality checks."""

import logging

from pyspark.sql import DataFrame

from haulsheet.sources.tables import write_table

log = logging.getLogger("haulsheet")

PREVIEW_ROWS = 100


class GateFailed(ValueError):
    """Raised when a job completes but its output fails a data quality check."""


def log_rows(
    title: str, df: DataFrame, total: int, level: int = logging.WARNING
) -> None:
    """Log a non-zero row count and, if INFO logging is enabled, a preview of the rows.

    Use this for rows that the job returns. Use ``report_rows`` to persist any others.
    """
    if not total:
        return
    log.log(level, "%s: %d", title, total)
    if log.isEnabledFor(logging.INFO):
        for row in df.take(PREVIEW_ROWS):
            log.log(
                level, "  %s", " ".join(f"{k}={v!r}" for k, v in row.asDict().items())
            )
        if total > PREVIEW_ROWS:
            log.log(level, "  ... and %d more", total - PREVIEW_ROWS)


def report_rows(title: str, df: DataFrame, table: str) -> None:
    """Overwrite ``table`` with ``df``, even if empty, and log its location if it has rows."""
    log_rows(f"{title}, listed in {table}", df, write_table(df, table))
