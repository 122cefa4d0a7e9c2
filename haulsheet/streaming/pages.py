"""Document assembly from a stream of decoded pages.

Two queries are chained. The first deduplicates each batch to one decode per page, so a repeatedly
decoded document cannot overload a task. The second keeps the latest decode of each of a document's
pages in the state store, and upserts the document whenever a page arrives.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, struct, unix_micros, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from haulsheet.jobs.reporting import report_rows
from haulsheet.operators.pages import join_pages, latest_decodes, missing_pages
from haulsheet.schema import TABLE_SCHEMAS
from haulsheet.streaming.tables import read_stream, read_upserted, start, upsert

_STATE_SCHEMA = (
    "page_count int, numbers array<int>, times array<bigint>, texts array<string>"
)
_ASSEMBLED_SCHEMA = (
    "path string, page_count int, numbers array<int>, texts array<string>"
)
_ASSEMBLED_COLUMNS = pd.Index(["path", "page_count", "numbers", "texts"])
DOCUMENTS_SCHEMA = "path string, page_count int, missing_pages array<int>, text string"


def start_page_intake(
    pages: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append each batch's latest decode per page. Duplicates from a replayed batch are harmless."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        latest_decodes(batch_df).write.parquet(f"{folder}/decodes", mode="append")

    return start(pages, process_batch, f"{folder}/intake_checkpoint", interval)


def _keep_latest(
    key: tuple, decodes: Iterator[pd.DataFrame], state: GroupState
) -> Iterator:
    """Update a document's state with the latest decode per page, and emit all its pages."""
    page_count, page_numbers, timestamps, texts = state.getOption or (None, [], [], [])
    pages = dict(zip(page_numbers, zip(timestamps, texts)))
    for chunk in decodes:
        for _, record in chunk.to_numpy():
            page_no = record["page_no"]
            reported_count = record["page_count"]
            decoded_at = record["decoded_at"]
            text = record["page_text"]
            page_count = (
                reported_count
                if page_count is None
                else max(page_count, reported_count)
            )
            if page_no not in pages or decoded_at > pages[page_no][0]:
                pages[page_no] = decoded_at, text
    page_numbers = sorted(pages)
    timestamps, texts = map(list, zip(*map(pages.get, page_numbers)))
    state.update((page_count, page_numbers, timestamps, texts))
    # An explicit dtype and prebuilt column index avoid pandas inference for every document.
    document = np.array([(key[0], page_count, page_numbers, texts)], dtype=object)
    yield pd.DataFrame(document, columns=_ASSEMBLED_COLUMNS, dtype=object)


def start_assembly(
    pages: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Assemble documents from the page intake output. ``text`` is null until all pages arrive.

    Spark converts each column to pandas separately for every document, which costs far more than
    merging its few pages, so the decode fields are passed as a single struct column.
    """
    decode_struct = struct("page_no", "page_count", "decoded_at", "page_text").alias(
        "decode"
    )
    documents = (
        read_stream(pages.sparkSession, f"{folder}/decodes", TABLE_SCHEMAS["pdf_pages"])
        .withColumn("decoded_at", unix_micros("decoded_at"))
        .select("path", decode_struct)
        .groupBy("path")
        .applyInPandasWithState(
            _keep_latest, _ASSEMBLED_SCHEMA, _STATE_SCHEMA, "update", "NoTimeout"
        )
        .withColumn("missing_pages", missing_pages(col("numbers")))
        .withColumn("text", when(size("missing_pages") == 0, join_pages(col("texts"))))
        .select("path", "page_count", "missing_pages", "text")
    )
    return upsert(documents, folder, ["path"], interval)


def read_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``path, page_count, text`` for documents with no missing pages."""
    documents = read_upserted(spark, folder, DOCUMENTS_SCHEMA, ["path"])
    return documents.where("size(missing_pages) = 0").drop("missing_pages")


def read_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``path, page_count, missing_pages`` for documents that are still missing pages."""
    documents = read_upserted(spark, folder, DOCUMENTS_SCHEMA, ["path"])
    return documents.where("size(missing_pages) > 0").drop("text")


def report_incomplete(spark: SparkSession, folder: str, table: str) -> None:
    """Overwrite ``table`` with the full result of ``read_incomplete``."""
    report_rows("Documents still incomplete", read_incomplete(spark, folder), table)
