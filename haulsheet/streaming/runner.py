"""Run streaming jobs over the tables in a data folder, which may keep receiving new files."""

from collections.abc import Callable
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from haulsheet.schema import TABLE_SCHEMAS
from haulsheet.sources.tables import dataset_table
from haulsheet.sources.workspace import with_setting
from haulsheet.streaming import conversion, extraction, intake, pages, validation
from haulsheet.streaming.tables import BYTES_PER_BATCH, read_stream

POLL_SECONDS = 5

# Lookup tables, read as static DataFrames rather than streams.
_STATIC_TABLES = {"brokers"}


class StreamingJob(NamedTuple):
    """A streaming job's input tables, chained queries and output reader."""

    inputs: list[str]
    stages: list[Callable[..., StreamingQuery]]
    read: Callable[[SparkSession, str], DataFrame]


STREAMING_JOBS = {
    "conversion": StreamingJob(
        ["pdf_files"], [conversion.start_conversion], conversion.read_conversions
    ),
    "extraction": StreamingJob(
        ["load_texts", "brokers"], [extraction.start_extraction], extraction.read_loads
    ),
    "latest_loads": StreamingJob(
        ["load_texts"], [intake.start_latest_loads], intake.read_latest_loads
    ),
    "intake_health": StreamingJob(
        ["load_texts"], [intake.start_intake_health], intake.read_intake_health
    ),
    "pages": StreamingJob(
        ["pdf_pages"],
        [pages.start_page_intake, pages.start_assembly],
        pages.read_complete,
    ),
    "validation": StreamingJob(
        ["stored_loads", "keyed_loads"],
        [validation.start_validation],
        validation.read_verdicts,
    ),
}


def await_any_and_stop_all(queries: list[StreamingQuery]) -> None:
    """Wait until any query terminates or fails, then stop them all."""
    try:
        while not any(query.awaitTermination(POLL_SECONDS) for query in queries):
            pass
    finally:
        for query in queries:
            query.stop()


def run_stream(
    spark: SparkSession,
    name: str,
    data_dir: str,
    folder: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Run a job, resuming from its checkpoint in ``folder``, and return its output table.

    Without an ``interval`` the job stops after processing all available data. With one it runs until
    any of its queries stops or fails. ``state_partitions`` takes effect only on a job's first run.
    """

    def read_input(table: str) -> DataFrame:
        if table in _STATIC_TABLES:
            return dataset_table(spark, data_dir, table)
        path = f"{data_dir}/{table}.parquet"
        return read_stream(
            spark, path, TABLE_SCHEMAS[table], files_per_batch, bytes_per_batch
        )

    job, queries = STREAMING_JOBS[name], []
    inputs = list(map(read_input, job.inputs))
    with ExitStack() as stack:
        for start_stage in job.stages:
            with with_setting(spark, "spark.sql.shuffle.partitions", state_partitions):
                queries.append(start_stage(*inputs, folder, interval))
            stack.callback(queries[-1].stop)
            if interval is None:
                queries[-1].awaitTermination()
        await_any_and_stop_all(queries)
    return job.read(spark, folder)
