"""Command-line interface, run with ``python -m haulsheet <command>`` or ``spark-submit``."""

import argparse
import json
import logging
import pkgutil
from argparse import Namespace
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from haulsheet import plans
from haulsheet.functions.paths import (
    PDF_FOLDER,
    TEXT_FOLDER,
    document_name,
    source_folder,
    source_of,
)
from haulsheet.jobs import convert as converting
from haulsheet.jobs import extract as extracting
from haulsheet.jobs import ingest as ingesting
from haulsheet.jobs import learn as learning
from haulsheet.jobs import validate as validating
from haulsheet.jobs.reporting import GateFailed, log
from haulsheet.operators import extractors, inventory, validation
from haulsheet.schema import TABLE_SCHEMAS, TRUTH_FIELDS
from haulsheet.session import build_session
from haulsheet.sources.decoders import DECODERS, MARKDOWN_DECODERS
from haulsheet.sources.files import list_tree, scan_texts
from haulsheet.sources.tables import (
    DEFAULT_FORMAT,
    as_strings,
    read_table,
    select_source,
    truth_table,
    write_table,
)
from haulsheet.sources.workspace import (
    OUTPUT_SETTING,
    materialize,
    output_folder,
    with_setting,
)
from haulsheet.streaming.conversion import watch_tree
from haulsheet.streaming.extraction import start_extraction
from haulsheet.streaming.pages import report_incomplete
from haulsheet.streaming.runner import (
    STREAMING_JOBS,
    await_any_and_stop_all,
    run_stream,
)
from haulsheet.streaming.tables import BYTES_PER_BATCH


def _read_table_arg(spark: SparkSession, args: Namespace, table_name: str) -> DataFrame:
    return read_table(spark, table_name, args.table_format)


def _list_source_files(
    spark: SparkSession, args: Namespace, root_dir: str
) -> DataFrame:
    return list_tree(spark, args.base_path, source_folder(root_dir, args.source_name))


def _normalize_document_names(df: DataFrame) -> DataFrame:
    """Normalize full URLs in ``source_file``, if present, to the names used by extraction."""
    if "source_file" not in map(str.lower, df.columns):
        return df
    return df.withColumn("source_file", document_name(col("source_file")))


def _read_truth(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.truth.endswith(".json"):
        truth_df = truth_table(
            spark, json.loads(Path(args.truth).read_text(), parse_float=str)
        )
    else:
        truth_df = _read_table_arg(spark, args, args.truth)
    keyed_at_expr = (
        "keyed_at" if "keyed_at" in truth_df.columns else "timestamp(NULL) AS keyed_at"
    )
    return _normalize_document_names(
        as_strings(truth_df, TRUTH_FIELDS, keep=["truth_id", keyed_at_expr])
    )


def _read_brokers(spark: SparkSession, args: Namespace, df: DataFrame) -> DataFrame:
    if args.brokers_table:
        return _read_table_arg(spark, args, args.brokers_table)
    if args.broker_name:
        return df.select(
            "source", lit(args.broker_name).alias("broker_name")
        ).distinct()
    return spark.createDataFrame([], TABLE_SCHEMAS["brokers"])


def _resolve_extractors(
    spark: SparkSession, args: Namespace, brokers_df: DataFrame
) -> list:
    def read_required_table(option: str) -> DataFrame:
        if not getattr(args, option):
            raise SystemExit(f"The chosen extractors need --{option}")
        return _read_table_arg(spark, args, getattr(args, option))

    def build_extractor(name: str) -> extractors.Extractor:
        if name == "main":
            return extractors.main_layout(brokers_df)
        if name == "rules":
            return extractors.source_rules(read_required_table("rules_table"))
        if name == "learned":
            return extractors.learned_templates(read_required_table("templates"))
        return extractors.python_function(pkgutil.resolve_name(name), name)

    return list(map(build_extractor, args.extractors))


def _failure_table(spark: SparkSession, args: Namespace) -> str:
    return args.failure_table or output_folder(spark, "failed_files")


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.report:
        row_count = write_table(df, args.report, args.table_format)
        log.info("Wrote %d rows to %s", row_count, args.report)
    else:
        df.show(truncate=60)


def _report_validation(run: validating.ValidationRun, args: Namespace) -> None:
    """Write the full validation report and fail on any mismatch."""
    args.report = args.report or output_folder(
        run.report.sparkSession, "validation_report"
    )
    _write_or_show(run.report, args)
    validating.require_no_failures(run.failed_fields)


def convert(spark: SparkSession, args: Namespace) -> None:
    """Convert PDFs to text files, preserving the directory structure."""
    files_df = list_tree(spark, args.source_path)
    run = converting.convert_files(
        files_df,
        args.target_path,
        DECODERS[args.decoder],
        old_root="",
        new_root="",
        keep_text=False,
    )
    converting.report_failures(run.outcomes, _failure_table(spark, args))
    _write_or_show(run.outcomes, args)
    # Extraction consumes the Markdown output and must not run without it. Plain text has no consumer.
    if args.decoder in MARKDOWN_DECODERS:
        run.require_output()


def resume(spark: SparkSession, args: Namespace) -> None:
    """Incrementally convert the PDFs whose text files are missing, empty or stale."""
    listings = _list_source_files(spark, args, PDF_FOLDER), _list_source_files(
        spark, args, TEXT_FOLDER
    )
    targets = args.base_path, _failure_table(spark, args)
    _write_or_show(
        converting.resume_conversion(*listings, *targets, DECODERS[args.decoder]), args
    )


def list_pdfs(spark: SparkSession, args: Namespace) -> None:
    """List the PDFs with their text paths, name collisions and duplicates."""
    _write_or_show(
        inventory.pdf_inventory(_list_source_files(spark, args, PDF_FOLDER)), args
    )


def list_texts(spark: SparkSession, args: Namespace) -> None:
    """Read the text files in the source directories, excluding subdirectories."""
    files_df = _list_source_files(spark, args, TEXT_FOLDER)
    log.info("Found %d text files", inventory.count_texts(files_df))
    _write_or_show(inventory.text_documents(files_df), args)


def check_sources(spark: SparkSession, args: Namespace) -> None:
    """Try converting every PDF, report errors, and fail if a source has no converted files."""
    files_df = _list_source_files(spark, args, PDF_FOLDER)
    expected_sources_df = select_source(
        _read_brokers(spark, args, files_df), args.source_name
    )
    if args.source_name:
        expected_sources_df = spark.range(1).select(
            lit(args.source_name).alias("source")
        )
    failure_table = _failure_table(spark, args)
    counts_df = converting.check_sources(
        files_df, expected_sources_df, failure_table, DECODERS[args.decoder]
    )
    _write_or_show(counts_df, args)
    converting.require_all_sources_converted(counts_df)


def extract(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the loads table with records extracted from a directory of text files."""
    documents_df = scan_texts(spark, args.source_path)
    brokers_df = _read_brokers(spark, args, documents_df)
    inputs = documents_df, brokers_df, args.target_table
    options = {
        "table_format": args.table_format,
        "extractors": _resolve_extractors(spark, args, brokers_df),
    }
    if args.quarantine_table:
        extracting.publish_with_quarantine(*inputs, args.quarantine_table, **options)
    else:
        extracting.extract_to_table(*inputs, **options)


def replace(spark: SparkSession, args: Namespace) -> None:
    """Replace a live table with extracted records, including all rule fields, and report changes."""
    documents_df = scan_texts(spark, args.source_path)
    rules_df = spark.createDataFrame([], TABLE_SCHEMAS["field_rules"])
    rules_df = (
        _read_table_arg(spark, args, args.rules_table) if args.rules_table else rules_df
    )
    inputs = documents_df, _read_brokers(spark, args, documents_df), rules_df
    _write_or_show(
        extracting.replace_loads_table(*inputs, args.target_table, args.table_format),
        args,
    )


def validate(spark: SparkSession, args: Namespace) -> None:
    """Validate a table against the ground truth, report every field, and fail on any mismatch."""
    loads_df = _normalize_document_names(
        _read_table_arg(spark, args, args.source_table)
    )
    _report_validation(validating.validate(_read_truth(spark, args), loads_df), args)


def correct(spark: SparkSession, args: Namespace) -> None:
    """Apply manually entered values to a table's records, and write them with an audit trail."""
    inputs = _read_table_arg(spark, args, args.source_table), _read_truth(spark, args)
    audit_table = args.audit_table or output_folder(spark, "corrections")
    _write_or_show(
        validating.correct(*inputs, args.target_table, audit_table, args.table_format),
        args,
    )


def gate(spark: SparkSession, args: Namespace) -> None:
    """Summarize validation in a single row and fail on any mismatch."""
    loads_df = _normalize_document_names(
        _read_table_arg(spark, args, args.source_table)
    )
    pairs_df = validation.pair_with_targets(_read_truth(spark, args), loads_df)
    summary_df = materialize(validation.validation_gate(pairs_df))
    _write_or_show(summary_df, args)
    validating.require_no_failures(summary_df.first().failed_fields)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Run conversion, extraction and validation end to end."""
    files_df = _list_source_files(spark, args, PDF_FOLDER)
    brokers_df = _read_brokers(spark, args, files_df)
    truth_df = _read_truth(spark, args)
    if args.source_name:
        truth_df = validation.filter_truth_by_source(
            truth_df, args.source_name, keep_unplaced=True
        )
    run = ingesting.ingest(
        files_df,
        brokers_df,
        truth_df,
        args.loads_table,
        _failure_table(spark, args),
        text_root=args.base_path,
        decoder=DECODERS[args.decoder],
        table_format=args.table_format,
        extractors=_resolve_extractors(spark, args, brokers_df),
    )
    _report_validation(run, args)


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Convert one source's PDFs, extract from all its text files, and validate the new table."""
    pdfs_df = _list_source_files(spark, args, PDF_FOLDER)
    texts_df = _list_source_files(spark, args, TEXT_FOLDER)
    brokers_df = _read_brokers(spark, args, pdfs_df)
    _, run = ingesting.rebuild_source(
        args.source_name,
        pdfs_df,
        texts_df,
        brokers_df,
        _read_truth(spark, args),
        args.base_path,
        args.loads_table,
        _failure_table(spark, args),
        decoder=DECODERS[args.decoder],
        table_format=args.table_format,
        extractors=_resolve_extractors(spark, args, brokers_df),
    )
    _report_validation(run, args)


def score(spark: SparkSession, args: Namespace) -> None:
    """Apply a saved model to a table of new documents or loads."""
    input_df = _read_table_arg(spark, args, args.source_table)
    if "source" not in input_df.columns:
        input_df = input_df.withColumn("source", source_of(col("source_file")))
    places_df = (
        _read_table_arg(spark, args, args.places_table) if args.places_table else None
    )
    _write_or_show(learning.score(args.kind, args.model, input_df, places_df), args)


def watch_pdfs(spark: SparkSession, args: Namespace) -> None:
    """Stream incoming PDFs into text and failure tables, converting each file once."""
    input_location = args.base_path, source_folder(PDF_FOLDER, args.source_name)
    await_any_and_stop_all(
        watch_tree(
            spark, *input_location, args.folder, args.interval, DECODERS[args.decoder]
        )
    )


def watch_texts(spark: SparkSession, args: Namespace) -> None:
    """Stream records from incoming text files into a loads table, processing each file once."""
    documents_df = scan_texts(spark, args.source_path, args.batch_bytes)
    source_df = spark.range(1).select(
        source_of(lit(f"{args.source_path}/")).alias("source")
    )
    brokers_df = _read_brokers(spark, args, source_df)
    start_extraction(
        documents_df, brokers_df, args.folder, args.interval
    ).awaitTermination()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the tables in a data directory, resuming from its checkpoint."""
    job_args = args.stream, args.data_dir, args.folder, args.interval
    _write_or_show(run_stream(spark, *job_args, bytes_per_batch=args.batch_bytes), args)
    if args.stream == "pages":
        report_incomplete(spark, args.folder, f"{args.folder}/incomplete")


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a data directory."""
    _write_or_show(plans.catalog()[args.query](spark, args.data_dir), args)


_ARGUMENTS = {
    "query": {
        "choices": sorted(plans.catalog()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "stream": {"choices": sorted(STREAMING_JOBS)},
    "kind": {"choices": learning.MODEL_KINDS},
    "source_name": {
        "metavar": "SOURCE",
        "help": "the name in the folder source=<name>",
    },
    "--source_path": {"required": True, "help": "folder to read"},
    "--target_path": {"required": True, "help": "folder to write the text files to"},
    "--base_path": {"required": True, "help": "folder that holds pdf/ and txt/"},
    "--source_name": {"help": "work on the folder source=<name> only"},
    "--data_dir": {
        "required": True,
        "help": "folder that holds the tables as <name>.parquet",
    },
    "--folder": {
        "required": True,
        "help": "folder for the stream's tables and checkpoint",
    },
    "--interval": {
        "help": "keep running, as in '1 minute'; by default stop when caught up"
    },
    "--source_table": {"required": True, "help": "table to read"},
    "--target_table": {"required": True, "help": "loads table to replace"},
    "--loads_table": {"required": True, "help": "loads table to replace"},
    "--quarantine_table": {
        "help": "keep unusable documents here instead of in the loads table"
    },
    "--failure_table": {
        "help": "table for the PDFs that fail; by default failed_files"
    },
    "--audit_table": {"help": "table for the replaced values; by default corrections"},
    "--extractors": {
        "nargs": "+",
        "default": [],
        "help": "any of learned, main, rules and module:function, first choice first; default main",
    },
    "--rules_table": {"help": "table with the labels of each source's fields"},
    "--templates": {"help": "table of learned templates"},
    "--model": {
        "required": True,
        "help": "folder that a training query saved its model to",
    },
    "--places_table": {
        "help": "table of ZIP codes and their coordinates, for the pay model"
    },
    "--batch_bytes": {
        "type": int,
        "default": BYTES_PER_BATCH,
        "help": "most input in one batch",
    },
    "--output_dir": {
        "help": "folder for results without a name of their own, and for models"
    },
    "--truth": {
        "required": True,
        "help": "table of truth records, or a .json list of them",
    },
    "--brokers_table": {"help": "table with the broker_name of each source"},
    "--broker_name": {"help": "one company name to look for in all documents"},
    "--decoder": {"choices": sorted(DECODERS), "default": "markdown"},
    "--report": {
        "help": "table to write the result to; by default its first rows are shown"
    },
    "--table_format": {
        "default": DEFAULT_FORMAT,
        "help": "parquet, orc or, in a catalog, delta",
    },
}

_TREE_ARGS = ["--base_path", "--source_name"]
_BROKER_ARGS = ["--brokers_table", "--broker_name"]
_CONVERSION_ARGS = ["--decoder", "--failure_table", "--report"]
_EXTRACTION_ARGS = [*_BROKER_ARGS, "--extractors", "--rules_table", "--templates"]
_STREAMING_ARGS = ["--folder", "--interval"]
_COMMANDS = {
    convert: ["--source_path", "--target_path", *_CONVERSION_ARGS],
    resume: [*_TREE_ARGS, *_CONVERSION_ARGS],
    list_pdfs: [*_TREE_ARGS, "--report"],
    list_texts: [*_TREE_ARGS, "--report"],
    check_sources: [*_TREE_ARGS, *_BROKER_ARGS, *_CONVERSION_ARGS],
    extract: [
        "--source_path",
        "--target_table",
        *_EXTRACTION_ARGS,
        "--quarantine_table",
    ],
    replace: [
        "--source_path",
        "--target_table",
        *_BROKER_ARGS,
        "--rules_table",
        "--report",
    ],
    validate: ["--source_table", "--truth", "--report"],
    gate: ["--source_table", "--truth", "--report"],
    correct: [
        "--source_table",
        "--truth",
        "--target_table",
        "--audit_table",
        "--report",
    ],
    ingest: [
        *_TREE_ARGS,
        "--loads_table",
        "--truth",
        *_EXTRACTION_ARGS,
        *_CONVERSION_ARGS,
    ],
    rebuild: [
        "source_name",
        "--base_path",
        "--loads_table",
        "--truth",
        *_EXTRACTION_ARGS,
        *_CONVERSION_ARGS,
    ],
    score: ["kind", "--model", "--source_table", "--places_table", "--report"],
    watch_pdfs: [*_TREE_ARGS, *_STREAMING_ARGS, "--decoder"],
    watch_texts: ["--source_path", *_STREAMING_ARGS, "--batch_bytes", *_BROKER_ARGS],
    stream: ["stream", "--data_dir", *_STREAMING_ARGS, "--batch_bytes", "--report"],
    query: ["query", "--data_dir", "--report"],
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "haulsheet",
        description="A table is a catalog name or, with a slash in it, a folder.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arguments in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in (*arguments, "--table_format", "--output_dir"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if a quality check failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    default_output_dir = spark.conf.get(OUTPUT_SETTING, f"{warehouse_dir}/haulsheet")
    try:
        with with_setting(spark, OUTPUT_SETTING, args.output_dir or default_output_dir):
            args.command(spark, args)
    except GateFailed as exc:
        log.error("%s", exc)
        return 1
    return 0
