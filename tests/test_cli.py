"""The commands over real folders. The documents are made up for the tests."""

import json
import time

import pytest

from haulsheet.cli import main
from haulsheet.sources.tables import read_table
from haulsheet.streaming.conversion import read_conversions, watch_tree
from tests.samples import CONFIRMATION, RECORD, pdf
from tests.support import data_dir, create_df, collect_sorted_tuples

FILES = {
    "pdf/source=ACME/load 700412.pdf": pdf(CONFIRMATION),
    "pdf/source=ACME/.hidden.PDF": pdf("hidden"),
    "pdf/source=ACME/_old/2024/fwd+[1] 100%.pdf": pdf("deep"),
    "pdf/source=ACME/scan.pdf": pdf(""),
    "pdf/source=ACME/notes.md": b"ignored",
    "pdf/source=BOLT/empty.pdf": b"",
}
OTHER_SOURCE_RECORD = {
    "source_file": "txt/source=BOLT/b.txt",
    "loadConfirmationNumber": "9",
}
BROKER_ARGS = ("--broker_name", RECORD["broker_name"])


@pytest.fixture
def base(spark, tmp_path):
    for name, content in FILES.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    return tmp_path


def run(*args):
    return main([str(arg) for arg in args])


def report(spark, base, *args, status=0):
    report_dir = base / f"report{len(list(base.iterdir()))}"
    assert run(*args, "--report", report_dir) == status
    return read_table(spark, str(report_dir))


def write_truth_file(base, *extra_records, **overrides):
    (base / "truth.json").write_text(json.dumps([RECORD | overrides, *extra_records]))
    return "--truth", base / "truth.json"


def test_convert_then_extract_then_validate(spark, base, caplog):
    text_dir = base / "txt/source=ACME"
    assert (
        run(
            "convert",
            "--source_path",
            base / "pdf/source=ACME",
            "--target_path",
            text_dir,
        )
        == 0
    )
    assert (text_dir / "_old/2024/fwd+[1] 100%.txt").read_text() == "deep\n\n"
    assert (text_dir / ".hidden.txt").exists()

    (text_dir / "sub").mkdir()
    (text_dir / "sub/deeper.txt").write_text(CONFIRMATION)
    assert (
        run(
            "extract",
            "--source_path",
            text_dir,
            "--target_table",
            "cli_loads",
            *BROKER_ARGS,
        )
        == 0
    )
    url = f"file:{text_dir}/load%20700412.txt"
    assert collect_sorted_tuples(spark.table("cli_loads"), "source_file") == [
        (url.removeprefix(f"file:{base}/"),)
    ]

    for command in ("validate", "gate"):
        validation_args = command, "--source_table", "cli_loads"
        assert run(*validation_args, *write_truth_file(base, source_file=url)) == 0
        assert run(*validation_args, *write_truth_file(base, carrier_mc="1")) == 1
        assert caplog.messages[-1] == "2 fields differ from the truth records"


def test_only_markdown_conversion_fails_on_empty_output(base, caplog):
    for source in ("pdf/source=BOLT", "nowhere"):
        path_args = "--source_path", base / source, "--target_path", base / "out"
        assert run("convert", *path_args) == 1
        assert run("convert", *path_args, "--decoder", "plain") == 0
    assert (
        "path='empty.pdf' source='BOLT' error='the file does not start with"
        in caplog.text
    )


def test_ingest_keeps_the_table_when_validation_fails(spark, base):
    (base / "txt/source=ACME").mkdir(parents=True)
    (base / "txt/source=ACME/left over.txt").write_text(CONFIRMATION)
    ingest_args = (
        "ingest",
        "--base_path",
        base,
        "--loads_table",
        base / "loads",
        *BROKER_ARGS,
    )
    matching_key = {"source_file": "txt/source=ACME/load%20700412.txt"}

    assert (
        run(
            *ingest_args,
            "--source_name",
            "BOLT",
            *write_truth_file(base, **matching_key),
        )
        == 1
    )
    assert not (base / "loads").exists()
    assert run(*ingest_args, "--source_name", "ACME", *write_truth_file(base)) == 1
    load_numbers = collect_sorted_tuples(
        read_table(spark, f"{base}/loads"), "loadConfirmationNumber"
    )
    assert load_numbers == [("",), ("",), ("700412",), ("",)]
    assert run(*ingest_args, *write_truth_file(base, **matching_key)) == 0
    assert (
        run(
            *ingest_args,
            "--source_name",
            "ACME",
            *write_truth_file(base, OTHER_SOURCE_RECORD, **matching_key),
        )
        == 0
    )


def test_rebuild_reads_entire_source_directory_and_validates_only_that_source(
    spark, base, caplog
):
    for source in ("ACME", "BOLT"):
        (base / f"txt/source={source}").mkdir(parents=True)
        for name in ("left over.txt", "scan.txt"):
            (base / f"txt/source={source}/{name}").write_text("Trip #: 1")
    options = (
        "--base_path",
        base,
        "--loads_table",
        "rebuilt",
        *BROKER_ARGS,
        "--output_dir",
        base / "out",
    )
    matching_key = {"source_file": "txt/source=ACME/load%20700412.txt"}

    assert run("rebuild", "BOLT", *options, *write_truth_file(base)) == 1
    assert not spark.catalog.tableExists("rebuilt")
    failures_df = read_table(spark, f"{base}/out/failed_files")
    assert collect_sorted_tuples(failures_df, "path") == [
        ("pdf/source=BOLT/empty.pdf",)
    ]
    assert (
        run(
            "rebuild",
            "ACME",
            *options,
            *write_truth_file(base, carrier_mc="1", **matching_key),
        )
        == 1
    )
    assert caplog.messages[-1] == "1 fields differ from the truth records"
    assert collect_sorted_tuples(spark.table("rebuilt"), "loadConfirmationNumber") == [
        ("1",),
        ("700412",),
    ]
    assert (
        run(
            "rebuild",
            "ACME",
            *options,
            *write_truth_file(base, OTHER_SOURCE_RECORD, **matching_key),
        )
        == 0
    )
    assert (base / "txt/source=BOLT/scan.txt").read_text() == "Trip #: 1"


def read_order(text):
    return {"loadConfirmationNumber": text.split()[1], "Carrier_MC": 42}


def test_extract_with_selected_extractors_then_replace_and_correct(spark, base):
    text_dir = base / "txt/source=ACME"
    text_dir.mkdir(parents=True)
    (text_dir / "a.txt").write_text(CONFIRMATION)
    (text_dir / "b.txt").write_text("Order X-9 pays 75.00 for: rice")
    rule_specs = [("totalcarrierpay", "pays", "number"), ("cargo", "for", "line")]
    rules = [
        {
            "rule_id": 1,
            "source": "ACME",
            "field_name": field,
            "label": label,
            "value_kind": kind,
        }
        for field, label, kind in rule_specs
    ]
    create_df(spark, "field_rules", rules).write.parquet(str(base / "rules"))
    options = (
        "--source_path",
        text_dir,
        "--target_table",
        "chosen",
        "--rules_table",
        base / "rules",
    )

    extractor_args = "--extractors", "main", "rules", "tests.test_cli:read_order"
    assert run("extract", *options, *extractor_args) == 0
    loads_df = spark.table("chosen")
    assert collect_sorted_tuples(
        loads_df, "loadConfirmationNumber", "totalCarrierPay", "carrier_mc"
    ) == [
        ("700412", "2450.00", "5550123"),
        ("X-9", "75.00", "42"),
    ]
    changes_df = report(spark, base, "replace", *options, *BROKER_ARGS).filter(
        "change != 'kept'"
    )
    assert collect_sorted_tuples(changes_df) == [("cargo", "added", 2, 2, 0, 2)]
    truth_args = write_truth_file(
        base, source_file=f"file:{text_dir}/a.txt", carrier_mc=" 7 "
    )
    assert (
        run(
            "correct",
            "--source_table",
            "chosen",
            "--target_table",
            "chosen",
            *truth_args,
        )
        == 0
    )
    assert collect_sorted_tuples(spark.table("chosen"), "carrier_mc") == [("7",), ("",)]


def test_list_pdfs_and_check_sources(spark, base):
    pdfs_df = report(spark, base, "list-pdfs", "--base_path", base)
    assert collect_sorted_tuples(pdfs_df, "path", "length") == sorted(
        (name, len(content))
        for name, content in FILES.items()
        if not name.endswith(".md")
    )
    bolt_pdfs_df = report(
        spark, base, "list-pdfs", "--base_path", base, "--source_name", "BOLT"
    )
    assert collect_sorted_tuples(bolt_pdfs_df, "source", "text_path") == [
        ("BOLT", "txt/source=BOLT/empty.txt")
    ]
    counts_df = report(spark, base, "check-sources", "--base_path", base, status=1)
    assert collect_sorted_tuples(counts_df) == [
        ("ACME", 5, 1, 0, 4, 1, True),
        ("BOLT", 1, 0, 1, 0, 0, False),
    ]
    assert run("check-sources", "--base_path", base, "--source_name", "ACME") == 0
    assert run("check-sources", "--base_path", base, "--source_name", "ABSENT") == 1


def test_resume_completes_interrupted_conversion(spark, base):
    first_run_df = report(spark, base, "resume", "--base_path", base)
    completed_file = base / "txt/source=ACME/.hidden.txt"
    original_mtime = completed_file.stat().st_mtime_ns
    (base / "txt/source=ACME/load 700412.txt").write_text("")
    second_run_df = report(spark, base, "resume", "--base_path", base)
    assert collect_sorted_tuples(
        second_run_df, "text_path", "sha256"
    ) == collect_sorted_tuples(first_run_df, "text_path", "sha256")
    actions = [action for (action,) in collect_sorted_tuples(second_run_df, "action")]
    assert actions == ["kept", "kept", "converted", "converted", "failed"]
    assert completed_file.stat().st_mtime_ns == original_mtime
    assert collect_sorted_tuples(
        report(spark, base, "list-texts", "--base_path", base)
    ) == [("txt/source=ACME/load%20700412.txt", "ACME", CONFIRMATION)]


def test_watch_processes_each_new_file_exactly_once(spark, base):
    text_dir = base / "txt/source=ACME"
    text_dir.mkdir(parents=True)
    for name in ("first", "second"):
        (base / f"pdf/source=BOLT/_{name} 1%.PDF").write_bytes(pdf(name))
        (text_dir / f"{name}.txt").write_text(CONFIRMATION)
        bolt_args = "--base_path", base, "--source_name", "BOLT"
        assert run("watch-pdfs", *bolt_args, "--folder", base / "converted") == 0
        assert (
            run(
                "watch-texts",
                "--source_path",
                text_dir,
                "--folder",
                base / "read",
                *BROKER_ARGS,
            )
            == 0
        )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{base}/converted/texts"), "text_path", "batch"
    ) == [
        ("txt/source=BOLT/_first 1%.txt", 0),
        ("txt/source=BOLT/_second 1%.txt", 1),
    ]
    failures_df = spark.read.parquet(f"{base}/converted/failures")
    assert collect_sorted_tuples(failures_df, "path") == [
        ("pdf/source=BOLT/empty.pdf",)
    ]
    loads_df = spark.read.parquet(f"{base}/read/loads")
    assert collect_sorted_tuples(loads_df, *RECORD) == [tuple(RECORD.values())] * 2


def test_watch_with_trigger_interval_detects_files_added_after_start(spark, base):
    queries = watch_tree(
        spark, str(base), "pdf/source=BOLT/", f"{base}/out", "1 second"
    )
    try:
        (base / "landing").write_bytes(pdf("late"))
        (base / "landing").rename(base / "pdf/source=BOLT/.late.pdf")
        deadline = time.monotonic() + 90
        while (
            len(
                converted_rows := collect_sorted_tuples(
                    read_conversions(spark, f"{base}/out"), "text"
                )
            )
            < 2
        ):
            assert time.monotonic() < deadline
            time.sleep(0.5)
    finally:
        for query in queries:
            query.stop()
    assert converted_rows == [("late\n\n",), (None,)]


def test_query_and_stream_commands_run_on_data_directory(spark, base):
    data_args = "--data_dir", data_dir("sf0.001")
    document_count = report(
        spark, base, "query", "load_number_and_pay", *data_args
    ).count()
    daily_health_df = report(
        spark, base, "stream", "intake_health", *data_args, "--folder", base / "health"
    )
    assert daily_health_df.groupBy().sum("documents").first()[0] == document_count > 0
