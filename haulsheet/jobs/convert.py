"""Jobs that convert a directory tree of PDFs to a mirrored tree of text files."""

from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    sha2,
    when,
)

from haulsheet.functions.paths import PDF_FOLDER, TEXT_FOLDER, mirror_path
from haulsheet.jobs.reporting import GateFailed, log, log_rows, report_rows
from haulsheet.operators import conversion
from haulsheet.operators.inventory import reconcile_trees, with_digest
from haulsheet.operators.skew import BROADCAST_ROWS, flag_bloom_matches, bloom_prefilter
from haulsheet.sources.decoders import Decoder, markdown_pages, plain_pages
from haulsheet.sources.files import write_texts
from haulsheet.sources.workspace import materialize, materialize_with


class ConversionRun(NamedTuple):
    """``outcomes`` has ``path, source, text_path, ok, written, collides, text, error`` per PDF."""

    outcomes: DataFrame
    converted: int

    def require_output(self) -> None:
        """Raise if no PDF was converted, which indicates a wrong folder or a broken feed."""
        if not self.converted:
            raise GateFailed("No PDF was converted")


def report_failures(files: DataFrame, table: str) -> None:
    """Write ``path, source, error`` for each failed file to ``table``."""
    failed = files.filter("error IS NOT NULL").select("path", "source", "error")
    report_rows("Failed files", failed, table)


def _write_texts_once(
    conversions: DataFrame, target_root: str | None, keep_text: bool
) -> tuple[DataFrame, Counter]:
    """Write the selected texts and materialize the outcomes to avoid decoding or writing twice."""
    if target_root is not None:
        conversions = (
            write_texts(conversions, target_root)
            .withColumn("written", expr("written AND write_error IS NULL"))
            .withColumn("error", coalesce("error", "write_error"))
            .drop("write_error")
        )
    if not keep_text:
        pending_text = when(col("contested"), col("text"))
        conversions = conversions.withColumns(
            {"sha256": sha2("text", 256), "text": pending_text}
        )
    outcomes, totals = materialize_with(
        conversions,
        failed=expr("count_if(error IS NOT NULL AND NOT contested)"),
        **{flag: count_if(flag) for flag in ("written", "collides", "contested")},
    )
    return outcomes, Counter(totals)


def convert_files(
    files: DataFrame,
    target_root: str | None,
    decoder: Decoder = markdown_pages,
    old_root: str = PDF_FOLDER,
    new_root: str = TEXT_FOLDER,
    keep_text: bool = True,
) -> ConversionRun:
    """Decode each PDF once and write its text under ``target_root``, unless that is ``None``.

    Decode and write errors are reported without failing the run. Each text is written by the task
    that decodes it; only PDFs with a possible output path collision are deferred to a second pass.
    If ``keep_text`` is false, outcomes hold each text's ``sha256`` to avoid storing the text twice.
    """
    pdfs = conversion.flag_possible_collisions(files, old_root, new_root)
    initial_flags = {"written": expr("ok AND NOT contested"), "collides": lit(False)}
    conversions = conversion.convert_pdfs(
        pdfs, decoder, old_root, new_root
    ).withColumns(initial_flags)
    outcomes, totals = _write_texts_once(conversions, target_root, keep_text)
    if totals["contested"]:
        collisions = conversion.resolve_path_collisions(outcomes.filter("contested"))
        collisions = collisions.withColumn("contested", lit(False))
        resolved, resolved_totals = _write_texts_once(
            collisions, target_root, keep_text
        )
        outcomes = outcomes.filter("NOT contested").unionByName(resolved)
        totals = totals + resolved_totals
    outcomes = outcomes.drop("contested", *([] if keep_text else ["text"]))
    log_rows(
        "Failed files", outcomes.select("path", "error").dropna(), totals["failed"]
    )
    collisions = outcomes.filter("collides").select("path", "text_path", "written")
    log_rows("PDFs that share a text path", collisions, totals["collides"])
    log.info("Converted %d PDF files", totals["written"])
    return ConversionRun(outcomes, totals["written"])


def _select_pending_pdfs(
    pdf_files: DataFrame, paths: DataFrame, totals: dict
) -> DataFrame:
    """Select the PDFs whose text path is not marked ``kept``, avoiding a shuffle of their content.

    If both path sets are too large to broadcast, only files the Bloom filters cannot classify
    are joined.
    """
    files = pdf_files.withColumn("text_path", mirror_path(col("path")))
    pending = paths.filter("NOT kept")
    up_to_date = paths.filter("kept")
    join_keys = ["text_path"]
    if totals["due"] <= BROADCAST_ROWS:
        files = files.join(broadcast(pending), join_keys, "semi")
    elif totals["kept"] <= BROADCAST_ROWS:
        files = files.join(broadcast(up_to_date), join_keys, "anti")
    else:
        files = flag_bloom_matches(
            bloom_prefilter(files, pending, join_keys),
            up_to_date,
            join_keys,
            "doubtful",
        )
        confirmed = files.filter("doubtful").join(pending, join_keys, "semi")
        files = files.filter("NOT doubtful").unionByName(confirmed)
    return files.select(*pdf_files.columns)


def resume_conversion(
    pdf_files: DataFrame,
    text_files: DataFrame,
    target_root: str,
    failure_table: str,
    decoder: Decoder = markdown_pages,
) -> DataFrame:
    """Incrementally convert the PDFs whose text is missing, empty or stale.

    Selection uses file names, sizes and modification times, so PDFs with up-to-date text are never
    decoded. Returns ``text_path, action, sha256``.
    """
    paths, totals = materialize_with(
        reconcile_trees(pdf_files, text_files)
        .filter("pdfs > 0")
        .selectExpr("text_path", "status = 'current' AS kept"),
        kept=count_if("kept"),
        due=expr("count_if(NOT kept)"),
    )
    log.info("Keeping %d texts and converting %d", totals["kept"], totals["due"])
    run = convert_files(
        _select_pending_pdfs(pdf_files, paths, totals),
        target_root,
        decoder,
        keep_text=False,
    )
    report_failures(run.outcomes, failure_table)
    new_digests = run.outcomes.filter("written").selectExpr(
        "text_path", "sha256 AS new_sha256"
    )
    existing_digests = with_digest(
        text_files.filter("endswith(path, '.txt')")
    ).selectExpr("path AS text_path", "sha256")
    return (
        paths.join(new_digests, "text_path", "left")
        .join(existing_digests, "text_path", "left")
        .selectExpr(
            "text_path",
            "if(kept, 'kept', nvl2(new_sha256, 'converted', 'failed')) AS action",
            "coalesce(new_sha256, sha256) AS sha256",
        )
    )


def decode_pages(
    files: DataFrame, failure_table: str, decoder: Decoder = plain_pages
) -> DataFrame:
    """Return one row per page of each readable PDF, and write failures to ``failure_table``."""
    decoded = materialize(conversion.decode_pdfs(files, decoder))
    report_failures(decoded, failure_table)
    return conversion.pdf_pages(decoded)


def check_sources(
    files: DataFrame,
    expected_sources: DataFrame,
    failure_table: str,
    decoder: Decoder = markdown_pages,
) -> DataFrame:
    """Decode each PDF without writing its text, report failures and count outcomes per source."""
    statuses = materialize(conversion.conversion_status(files, decoder))
    report_failures(statuses, failure_table)
    return conversion.conversion_gate(statuses, expected_sources)


def require_all_sources_converted(counts: DataFrame) -> None:
    """Raise if any source in the ``check_sources`` result has no successful conversions."""
    failed_sources = counts.filter("NOT passed")
    if total := failed_sources.count():
        log_rows("Sources that converted nothing", failed_sources, total)
        raise GateFailed(f"{total} sources converted nothing")
