"""Convert PDF files to pages and text.

The input is a file table or a directory listing. Each file is decoded in the task that reads it, so
PDF bytes are never shuffled. An unreadable file produces a row with an error.
"""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from haulsheet.functions.expressions import array_of, name_at, pushdown_barrier
from haulsheet.functions.paths import (
    PDF_FOLDER,
    TEXT_FOLDER,
    is_pdf,
    mirror_path,
    url_encoded,
)
from haulsheet.operators.extraction import with_load_fields, with_normalized
from haulsheet.operators.pages import join_pages
from haulsheet.operators.skew import flag_bloom_matches
from haulsheet.schema import LOAD_FIELDS
from haulsheet.sources.decoders import (
    SPANS_SCHEMA,
    Decoder,
    SpanDecoder,
    markdown_and_plain_pages,
    markdown_pages,
)
from haulsheet.sources.files import with_content
from haulsheet.sources.pdf import page_spans

PAGES_TYPE = ArrayType(StringType())

# Files grow many times larger when decoded to Python objects, so cap each batch to bound memory.
DECODE_BYTES = 256 << 10
DECODE_FILES = 64


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches after every ``DECODE_FILES`` files or ``DECODE_BYTES`` of content."""
    for batch in batches:
        start, size = 0, 0
        for end, content in enumerate(batch["content"], start=1):
            size += content.as_buffer().size if content.is_valid else 0
            if (
                size >= DECODE_BYTES
                or end - start == DECODE_FILES
                or end == batch.num_rows
            ):
                yield batch.slice(start, end - start)
                start, size = end, 0


def _decode_batches(
    decoder: Callable, result: pa.DataType, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def try_decode(content: bytes | None) -> tuple:
        if content is None:
            return None, "the file cannot be opened"
        try:
            return decoder(content), None
        except (ImportError, MemoryError):
            # These are executor failures. As per-file errors they would mark a whole run corrupt.
            raise
        except Exception as error:
            return None, str(error) or type(error).__name__

    def decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        outcomes = [try_decode(content.as_py()) for content in batch["content"]]
        return (
            batch.drop_columns("content")
            .append_column(
                "decoded", pa.array([value for value, _ in outcomes], result)
            )
            .append_column(
                "error", pa.array([error for _, error in outcomes], pa.string())
            )
        )

    return map(decode_batch, _split_batches(batches))


def scan_pdfs(files: DataFrame) -> DataFrame:
    """Filter to files with a ``.pdf`` extension (case-insensitive) at any directory depth."""
    return files.where(is_pdf(col("path")))


def decode_pdfs(
    files: DataFrame, decoder: SpanDecoder | Callable, result: DataType = PAGES_TYPE
) -> DataFrame:
    """Decode PDFs, replacing ``content`` with ``decoded`` and ``error``, one of which is null."""
    if isinstance(decoder, SpanDecoder):
        spans = decode_pdfs(files, page_spans, DataType.fromDDL(SPANS_SCHEMA))
        rendered = when(isnull("error"), decoder.render(col("decoded")))
        return spans.withColumn("decoded", pushdown_barrier(rendered))
    pdfs = with_content(scan_pdfs(files).drop("modificationtime", "length"))
    result_fields = [StructField("decoded", result), StructField("error", StringType())]
    schema = StructType([*pdfs.drop("content").schema, *result_fields])
    return pdfs.mapInArrow(
        partial(_decode_batches, decoder, to_arrow_type(result)), schema
    )


def pdf_pages(decoded: DataFrame) -> DataFrame:
    """Explode the output of ``decode_pdfs`` into one row per page of each readable file."""
    return decoded.selectExpr(
        "path", "size(decoded) AS page_count", "posexplode(decoded)"
    ).selectExpr("path", "pos + 1 AS page_no", "page_count", "col AS page_text")


def convert_pdfs(
    files: DataFrame,
    decoder: Decoder = markdown_pages,
    old_root: str = PDF_FOLDER,
    new_root: str = TEXT_FOLDER,
) -> DataFrame:
    """Convert each PDF to text, returning its ``path, source`` and ``text_path, ok, text, error``."""
    decoded = decode_pdfs(files, decoder)
    return decoded.select(
        *decoded.drop("decoded", "error").columns,
        mirror_path(col("path"), old_root, new_root).alias("text_path"),
        isnull("error").alias("ok"),
        join_pages(col("decoded")).alias("text"),
        "error",
    )


def flag_possible_collisions(
    files: DataFrame, old_root: str, new_root: str
) -> DataFrame:
    """Flag all PDFs that share a text path as ``contested``, allowing a few false positives.

    The flag is computed from the paths alone, so file contents are not shuffled.
    """
    pdfs = scan_pdfs(files).withColumn(
        "text_path", mirror_path(col("path"), old_root, new_root)
    )
    duplicate_paths = pdfs.groupBy("text_path").count().where("count > 1")
    return flag_bloom_matches(pdfs, duplicate_paths, ["text_path"], "contested").drop(
        "text_path"
    )


def resolve_path_collisions(conversions: DataFrame) -> DataFrame:
    """Add ``collides``, and ``written`` for the readable PDF with the lowest path per text path.

    This shuffles the text, so it is intended for PDFs flagged as ``contested``. Only files that
    differ just in the case of their extension can collide, so window partitions stay small.
    """
    window = Window.partitionBy("text_path")
    first_readable_path = F.min(when(col("ok"), col("path"))).over(window)
    return conversions.withColumns(
        {
            "written": col("path").eqNullSafe(first_readable_path),
            "collides": count("*").over(window) > 1,
        }
    )


def as_documents(conversions: DataFrame) -> DataFrame:
    """Return written conversions as documents, named as a scan of the text directory names them."""
    return conversions.where("written").select(
        url_encoded(col("text_path")).alias("source_file"), "source", "text"
    )


def conversion_status(files: DataFrame, decoder: Decoder = markdown_pages) -> DataFrame:
    """Return each file's ``status`` (converted, blank, failed or ignored) and ``error``."""
    status = "CASE WHEN NOT ok THEN 'failed' WHEN text = '' THEN 'blank' ELSE 'converted' END"
    pdfs = convert_pdfs(files, decoder).selectExpr(
        "path", "source", f"{status} status", "error"
    )
    non_pdfs = files.where(~is_pdf(col("path")))
    return pdfs.union(non_pdfs.selectExpr("path", "source", "'ignored'", "NULL"))


def conversion_gate(statuses: DataFrame, expected_sources: DataFrame) -> DataFrame:
    """Count files by status per source. A source passes if any file converted, even a blank one."""
    placeholder_rows = expected_sources.selectExpr(
        "source", "CAST(NULL AS string) AS status"
    )
    return (
        statuses.select("source", "status")
        .union(placeholder_rows)
        .groupBy("source")
        .agg(
            count("status").alias("files"),
            expr("count_if(status = 'ignored') AS ignored"),
            expr("count_if(status = 'failed') AS failed"),
            expr("count_if(status IN ('converted', 'blank')) AS converted"),
            expr("count_if(status = 'blank') AS blank"),
        )
        .withColumn("passed", col("converted") > 0)
    )


def converter_agreement(
    files: DataFrame,
    brokers: DataFrame,
    dual_decoder: SpanDecoder | Callable = markdown_and_plain_pages,
) -> DataFrame:
    """Count how often the two converters yield the same extracted value, per source and field.

    ``dual_decoder`` returns a file's Markdown pages and plain-text pages. Both records are
    extracted in the same row, so only the counts are shuffled.
    """
    pairs = decode_pdfs(files, dual_decoder, ArrayType(PAGES_TYPE)).where(
        "error IS NULL"
    )
    for index, text_format in enumerate(("markdown", "plain")):
        documents = with_normalized(
            pairs.withColumn("text", join_pages(col("decoded")[index]))
        )
        pairs = with_load_fields(documents, brokers).select(
            *pairs.columns, pushdown_barrier(array_of(LOAD_FIELDS)).alias(text_format)
        )
    return (
        pairs.selectExpr("source", "posexplode(arrays_zip(markdown, plain))")
        .select("source", "pos", "col.*")
        .groupBy("source", "pos")
        .agg(
            expr("count_if(markdown = '' AND plain = '') AS both_blank"),
            expr("count_if(markdown != '' AND markdown = plain) AS same"),
            expr("count_if(markdown != '' AND plain = '') AS markdown_only"),
            expr("count_if(markdown = '' AND plain != '') AS plain_only"),
            expr(
                "count_if(markdown != '' AND plain != '' AND markdown != plain) AS different"
            ),
        )
        .withColumn("pos", name_at(LOAD_FIELDS, col("pos")))
        .withColumnRenamed("pos", "field")
    )
