"""Streaming conversion of incoming PDFs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from haulsheet.operators.conversion import convert_pdfs, scan_pdfs
from haulsheet.operators.skew import repartition_if_small
from haulsheet.sources.decoders import Decoder, markdown_pages
from haulsheet.sources.files import list_tree
from haulsheet.sources.tables import SUCCESS_MARKER_OPTIONS, committed_folders
from haulsheet.sources.workspace import materialize_with, run_folder
from haulsheet.streaming.tables import read_batches, read_stream, start, write_batch

PDFS_PER_MANIFEST = 10_000
MANIFESTS_PER_BATCH = 100

ARRIVALS_SCHEMA = "path string, source string, root string"
CONVERSIONS_SCHEMA = "path string, source string, text_path string, ok boolean, text string, error string"


def start_conversion(
    files: DataFrame,
    folder: str,
    interval: str | None = None,
    decoder: Decoder = markdown_pages,
) -> StreamingQuery:
    """Decode each PDF once and append the result to ``folder/texts`` or ``folder/failures``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        conversions = convert_pdfs(
            repartition_if_small(batch_df, "path"), decoder
        ).persist()
        try:
            write_batch(
                conversions.filter("ok").drop("error"), f"{folder}/texts", batch_id
            )
            write_batch(
                conversions.filter("NOT ok").drop("text"),
                f"{folder}/failures",
                batch_id,
            )
        finally:
            conversions.unpersist()

    return start(files, process_batch, f"{folder}/checkpoint", interval)


def _record_arrivals(
    spark: SparkSession, root: str, subdir: str, manifest_dir: str
) -> None:
    """Append the PDFs under ``root/subdir`` to the manifest table, skipping those already listed."""
    new_files = scan_pdfs(list_tree(spark, root, subdir)).select(
        "path", "source", "root"
    )
    if committed := committed_folders(spark, manifest_dir):
        new_files = new_files.join(
            spark.read.schema(ARRIVALS_SCHEMA).parquet(manifest_dir), "path", "anti"
        )
    new_files, metrics = materialize_with(new_files, files=count("*"))
    if metrics["files"] or not committed:
        writer = new_files.write.options(
            **SUCCESS_MARKER_OPTIONS, maxRecordsPerFile=PDFS_PER_MANIFEST
        )
        writer.parquet(manifest_dir, mode="append")


def watch_tree(
    spark: SparkSession,
    root: str,
    subdir: str,
    folder: str,
    interval: str | None = None,
    decoder: Decoder = markdown_pages,
) -> list[StreamingQuery]:
    """Run ``start_conversion`` on the PDFs that arrive under ``root/subdir``.

    Spark's file source skips hidden and empty files, so tasks list the directory tree instead, once
    or every ``interval``, and append new paths to a manifest table that the conversion streams from.
    Each path is processed once, so a file must get its ``.pdf`` extension only when fully written.
    """
    manifest_dir = f"{folder}/arrivals"
    _record_arrivals(spark, root, subdir, manifest_dir)
    arrivals = read_stream(spark, manifest_dir, ARRIVALS_SCHEMA, MANIFESTS_PER_BATCH)
    queries = [start_conversion(arrivals, folder, interval, decoder)]
    if interval:
        ticks = spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
        checkpoint_dir = run_folder(spark, "ticks")
        poll_query = start(
            ticks,
            lambda *_: _record_arrivals(spark, root, subdir, manifest_dir),
            checkpoint_dir,
            interval,
        )
        queries.append(poll_query)
    return queries


def read_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Read successful and failed conversions, with one row per PDF processed so far."""
    texts = read_batches(spark, f"{folder}/texts", CONVERSIONS_SCHEMA)
    return texts.union(
        read_batches(spark, f"{folder}/failures", CONVERSIONS_SCHEMA)
    ).drop("batch")
