"""Plans that read tables as streams, process all available data and return the output table."""

from pyspark.sql import DataFrame, SparkSession

from haulsheet.operators.skew import has_few_splits
from haulsheet.sources.tables import dataset_table, next_version
from haulsheet.sources.workspace import output_folder
from haulsheet.streaming.pages import report_incomplete
from haulsheet.streaming.runner import STREAMING_JOBS, run_stream


def _new_stream_folder(spark: SparkSession, stream: str) -> str:
    return next_version(spark, output_folder(spark, f"{stream}_stream"))


def _run_stream_once(
    spark: SparkSession, stream: str, data_dir: str, folder: str = ""
) -> DataFrame:
    """Run a stream once. Small inputs use few state partitions, as state will not grow later."""
    is_small = has_few_splits(
        dataset_table(spark, data_dir, STREAMING_JOBS[stream].inputs[0])
    )
    num_partitions = spark.sparkContext.defaultParallelism if is_small else None
    folder = folder or _new_stream_folder(spark, stream)
    return run_stream(spark, stream, data_dir, folder, state_partitions=num_partitions)


def stream_convert_pdfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert PDFs to Markdown as they arrive, recording failures separately."""
    return _run_stream_once(spark, "conversion", data_dir).drop("source")


def stream_extract_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the loads table incrementally as documents arrive."""
    return _run_stream_once(spark, "extraction", data_dir)


def stream_latest_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest confirmation and pay for each load, regardless of arrival order."""
    return _run_stream_once(spark, "latest_loads", data_dir)


def stream_intake_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents and extraction misses per source and day to detect broken feeds."""
    return _run_stream_once(spark, "intake_health", data_dir)


def stream_assemble_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble documents from a stream of pages, emitting each once it is complete."""
    folder = _new_stream_folder(spark, "pages")
    complete_documents = _run_stream_once(spark, "pages", data_dir, folder)
    report_incomplete(spark, folder, output_folder(spark, "incomplete_documents"))
    return complete_documents


def stream_validate_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validation result per ground truth record; loads and truth arrive independently."""
    return _run_stream_once(spark, "validation", data_dir)
