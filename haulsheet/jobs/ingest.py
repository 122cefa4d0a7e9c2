"""End-to-end pipeline: convert PDFs to text, extract the loads table and validate it."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, zeroifnull

from haulsheet.jobs.convert import convert_files, report_failures
from haulsheet.jobs.extract import extract_to_table
from haulsheet.jobs.validate import ValidationRun, validate
from haulsheet.operators.conversion import as_documents
from haulsheet.operators.extractors import Extractor
from haulsheet.operators.inventory import is_extractable_path, text_documents
from haulsheet.operators.skew import broadcast_if_small, repartition_if_small
from haulsheet.operators.validation import failed_fields, filter_truth_by_source
from haulsheet.sources.decoders import Decoder, markdown_pages
from haulsheet.sources.tables import DEFAULT_FORMAT, read_table, select_source


def ingest(
    files: DataFrame,
    brokers: DataFrame,
    truth: DataFrame,
    loads_table: str,
    failure_table: str,
    text_root: str | None = None,
    decoder: Decoder = markdown_pages,
    table_format: str = DEFAULT_FORMAT,
    now: datetime | None = None,
    extractors: Sequence[Extractor] = (),
) -> ValidationRun:
    """Convert PDFs, extract records, overwrite the loads table and validate the result.

    Converted text is passed directly to extraction and written only if ``text_root`` is set. Text
    files from earlier runs are therefore not re-extracted, and a scanned PDF without text still
    yields a blank record. If no PDF converts, the run fails before modifying the loads table.
    Validation runs last, so validation failures do not roll back the write.
    """
    run = convert_files(files, text_root, decoder)
    report_failures(run.outcomes, failure_table)
    run.require_output()
    documents = repartition_if_small(as_documents(run.outcomes), "source_file")
    extract_to_table(documents, brokers, loads_table, table_format, now, extractors)
    return validate(truth, read_table(files.sparkSession, loads_table, table_format))


def rebuild_source(
    source: str,
    pdf_files: DataFrame,
    text_files: DataFrame,
    brokers: DataFrame,
    truth: DataFrame,
    base_path: str,
    loads_table: str,
    failure_table: str,
    decoder: Decoder = markdown_pages,
    table_format: str = DEFAULT_FORMAT,
    extractors: Sequence[Extractor] = (),
) -> tuple[DataFrame, ValidationRun]:
    """Convert one source's PDFs into its text folder, extract that whole folder, and validate it.

    ``pdf_files`` and ``text_files`` are tables or listings from before the run. Unlike ``ingest``,
    this includes existing text files unless the run overwrites them. Returns a summary and the
    validation run. The summary has one row per record, showing whether its text was newly converted
    and how it compares with the source's ground truth.
    """
    run = convert_files(select_source(pdf_files, source), base_path, decoder)
    report_failures(run.outcomes, failure_table)
    run.require_output()
    written = run.outcomes.filter("written")
    overwritten = broadcast_if_small(written.selectExpr("text_path AS path"))
    existing_docs = text_documents(
        select_source(text_files, source).join(overwritten, "path", "anti")
    )
    new_docs = as_documents(
        written.filter(is_extractable_path(col("text_path")) & (col("text") != ""))
    )
    documents = new_docs.unionByName(existing_docs)
    extract_to_table(
        documents, brokers, loads_table, table_format, extractors=extractors
    )
    loads = read_table(pdf_files.sparkSession, loads_table, table_format)
    validation = validate(filter_truth_by_source(truth, source), loads)
    validation_counts = (
        validation.pairs.filter("actual IS NOT NULL")
        .groupBy(col("target_file").alias("source_file"))
        .agg(
            count("*").alias("truth_records"),
            F.sum(failed_fields()).alias("mismatched_fields"),
        )
    )
    records = (
        loads.join(
            new_docs.select("source_file", lit(True).alias("converted")),
            "source_file",
            "left",
        )
        .join(validation_counts, "source_file", "left")
        .select(
            "source_file",
            lit(source).alias("source"),
            isnotnull("converted").alias("converted"),
            "loadConfirmationNumber",
            "totalCarrierPay",
            *(
                zeroifnull(name).alias(name)
                for name in ("truth_records", "mismatched_fields")
            ),
            lit(validation.missing_records).cast("bigint").alias("missing_records"),
        )
    )
    return records, validation
