"""Helpers for building small tables and comparing results."""

import math
import os
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulsheet.plans import sql
from haulsheet.schema import TABLE_SCHEMAS

NOON = datetime(2024, 3, 4, 12, tzinfo=UTC)


def data_dir(name: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def _get_required_defaults(table_name: str, row_index: int, row: dict) -> dict:
    """Return default values for the non-nullable columns of the given row."""
    file_defaults = {
        "source": "ACME",
        "modificationtime": NOON,
        "length": len(row.get("content", b"")),
    }
    document_defaults = {"source_file": f"doc{row_index:05}.txt", "source": "ACME"}
    return {
        "pdf_files": file_defaults,
        "text_files": file_defaults,
        "pdf_pages": {"decoded_at": NOON},
        "load_texts": {**document_defaults, "modificationtime": NOON},
        "stored_loads": {**document_defaults, "processed_at": "2024-03-04T12:00:00"},
        "keyed_loads": {"truth_id": row_index, "keyed_at": NOON},
    }.get(table_name, {})


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    assert all(row.keys() <= set(schema.names) for row in rows)
    return pa.Table.from_pylist(
        [
            _get_required_defaults(table_name, i, row) | row
            for i, row in enumerate(rows)
        ],
        schema,
    )


def create_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame for a known table. Omitted columns are null, or defaulted if non-nullable."""
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def texts(spark: SparkSession, *values: str | None) -> DataFrame:
    return create_df(spark, "load_texts", [{"text": value} for value in values])


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write every known table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Sort by all columns in schema order, then collect ``columns`` (default: all) as tuples."""
    return [
        tuple(row) for row in df.orderBy(*df.columns).select(*columns or "*").collect()
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stage_totals(spark: SparkSession) -> Iterator[Counter]:
    """Collect input and shuffle metrics for the jobs this thread starts inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Beyond 1000 stages, Spark evicts skipped stages (which did no work), then the oldest ones.
    assert len(stage_ids) < 500
    for stage in map(
        status_store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids)
    ):
        metrics.update(
            rows_read=stage.inputRecords(), bytes_shuffled=stage.shuffleWriteBytes()
        )
        metrics.update(rows_shuffled=stage.shuffleWriteRecords())


def run_reference_sql(query_name: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{folder}/{table_name}.parquet'"
            )
        return pa.table(connection.sql(sql.statement(query_name)))


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    def to_sorted_rows(table: pa.Table) -> list[tuple]:
        rows = zip(*(column.to_pylist() for column in table.columns))
        return sorted(
            rows, key=lambda row: [str(v) for v in row if not isinstance(v, float)]
        )

    assert actual.columns == expected.column_names
    actual_rows = to_sorted_rows(actual.toArrow())
    expected_rows = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)
