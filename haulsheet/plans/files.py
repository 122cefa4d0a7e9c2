"""Plans over the PDF and text directory trees and the decoded page log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from haulsheet.jobs import convert
from haulsheet.jobs.ingest import ingest, rebuild_source
from haulsheet.jobs.reporting import GateFailed, log
from haulsheet.operators import conversion, inventory, layout, pages
from haulsheet.plans.inputs import brokers, pdf_files, truth
from haulsheet.sources.decoders import Decoder, markdown_pages, plain_pages
from haulsheet.sources.tables import dataset_table
from haulsheet.sources.workspace import output_folder


def scan_pdf_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PDFs before conversion, with their text paths, name collisions and duplicates."""
    return inventory.pdf_inventory(dataset_table(spark, data_dir, "pdf_files"))


def scan_text_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the input text files for extraction, with encoded paths and decoded content."""
    files = dataset_table(spark, data_dir, "text_files")
    log.info("Found %d text files", inventory.count_texts(files))
    return inventory.text_documents(files)


def reconcile_file_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unconverted PDFs and stale, empty or orphaned text files."""
    trees = (
        dataset_table(spark, data_dir, name) for name in ("pdf_files", "text_files")
    )
    return inventory.reconcile_trees(*trees)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files in each tree, pending documents and stored records per source."""
    stages = ("pdf_files", "text_files", "load_texts", "stored_loads")
    return inventory.row_counts(
        **{name: dataset_table(spark, data_dir, name) for name in stages}
    )


def _failure_table(spark: SparkSession) -> str:
    return output_folder(spark, "failed_files")


def _convert(
    spark: SparkSession, data_dir: str, decoder: Decoder, folder: str
) -> DataFrame:
    run = convert.convert_files(
        pdf_files(spark, data_dir), output_folder(spark, folder), decoder
    )
    return run.outcomes.select("path", "text_path", "ok", "written", "text", "error")


def convert_pdfs_to_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each PDF as Markdown to a mirrored directory tree and return per-file results."""
    return _convert(spark, data_dir, markdown_pages, "markdown")


def convert_pdfs_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each PDF as plain text to a mirrored directory tree and return per-file results."""
    return _convert(spark, data_dir, plain_pages, "plain")


def convert_complex_pdfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each PDF to Markdown in reading order, handling headings, columns and tables."""
    return layout.convert_with_layout(pdf_files(spark, data_dir))


def resume_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted conversion, writing only missing, empty or stale text files."""
    trees = pdf_files(spark, data_dir), dataset_table(spark, data_dir, "text_files")
    targets = output_folder(spark, "markdown"), _failure_table(spark)
    return convert.resume_conversion(*trees, *targets)


def decode_pdf_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract plain text from each page of every readable PDF."""
    return convert.decode_pages(pdf_files(spark, data_dir), _failure_table(spark))


def conversion_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file in the PDF tree as converted, blank, ignored or failed, with a reason."""
    return conversion.conversion_status(pdf_files(spark, data_dir))


def conversion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files per source by conversion status and flag sources that produce no output."""
    inputs = pdf_files(spark, data_dir), brokers(spark, data_dir)
    return convert.check_sources(*inputs, _failure_table(spark))


def converter_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields extracted from the Markdown and plain text conversions."""
    return conversion.converter_agreement(
        pdf_files(spark, data_dir), brokers(spark, data_dir)
    )


def assemble_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate decoded pages into one text per document."""
    return pages.assemble_pages(dataset_table(spark, data_dir, "pdf_pages"))


def page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's missing and conflicting pages, which must be decoded again."""
    return pages.page_completeness(dataset_table(spark, data_dir, "pdf_pages"))


def ingest_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all PDFs, extract and write their loads, and return the validation report."""
    inputs = (read(spark, data_dir) for read in (pdf_files, brokers, truth))
    tables = output_folder(spark, "ingested_loads"), _failure_table(spark)
    return ingest(*inputs, *tables, text_root=output_folder(spark, "markdown")).report


def rebuild_source_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and validate the loads of the broker with the most files in the PDF tree."""
    file_counts = dataset_table(spark, data_dir, "pdf_files").groupBy("source").count()
    top_source = file_counts.orderBy(desc("count"), "source").first()
    if top_source is None:
        raise GateFailed("No PDF was converted")
    records, _ = rebuild_source(
        top_source.source,
        pdf_files(spark, data_dir),
        dataset_table(spark, data_dir, "text_files"),
        brokers(spark, data_dir),
        truth(spark, data_dir),
        base_path=output_folder(spark, "markdown"),
        loads_table=output_folder(spark, "source_loads"),
        failure_table=_failure_table(spark),
    )
    return records
