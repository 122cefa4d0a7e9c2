"""Tests that streaming matches batch results regardless of arrival order, batching and restarts."""

import random
import re
import threading
import time
from functools import partial

import pyarrow.parquet as pq
import pytest

from haulsheet.plans.streams import stream_assemble_pages
from haulsheet.sources.tables import read_table
from haulsheet.sources.workspace import OUTPUT_SETTING
from haulsheet.streaming import pages, tables, validation
from haulsheet.streaming.runner import STREAMING_JOBS, run_stream
from tests.samples import pdf
from tests.support import (
    NOON,
    create_arrow_table,
    assert_same_rows,
    run_reference_sql,
    read_rows,
    stage_totals,
    collect_sorted_tuples,
)


@pytest.fixture(autouse=True)
def small_state_and_no_success_files(configured):
    committer_conf = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    with configured({"spark.sql.shuffle.partitions": "2", **committer_conf}):
        yield


@pytest.fixture
def deliver(tmp_path):
    """Return a function that atomically adds rows to an input table as a new Parquet file."""

    def write_input_file(table, rows):
        table_dir = tmp_path / f"{table}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(create_arrow_table(table, rows), table_dir / ".landing")
        (table_dir / ".landing").rename(table_dir / f"{time.time_ns()}.parquet")

    return write_input_file


@pytest.fixture
def catch_up(spark, tmp_path):
    return partial(run_stream, spark, data_dir=str(tmp_path), folder=f"{tmp_path}/out")


def delete_last_checkpoint_commits(folder):
    """Delete each query's last commit to simulate a crash between writing and committing."""
    for commits_dir in folder.glob("*checkpoint/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("latest_loads", "stream_latest_loads"),
        ("intake_health", "stream_intake_health"),
        ("pages", "stream_assemble_pages"),
        ("validation", "stream_validate_loads"),
    ],
)
def test_matches_batch_result_after_out_of_order_input_and_crash(
    tmp_path, monkeypatch, awkward, deliver, catch_up, name, statement
):
    monkeypatch.setattr(tables, "MERGE_FACTOR", 2)
    inputs = {table: read_rows(awkward, table) for table in STREAMING_JOBS[name].inputs}
    for table, rows in inputs.items():
        random.Random(1).shuffle(rows)
        deliver(table, rows[0::3])
        deliver(table, rows[1::3])
    catch_up(name, files_per_batch=1)
    delete_last_checkpoint_commits(tmp_path / "out")
    for table, rows in inputs.items():
        deliver(table, rows[2::3])
    assert_same_rows(catch_up(name), run_reference_sql(statement, awkward))


def test_conversion_outputs_each_pdf_exactly_once(spark, tmp_path, deliver, catch_up):
    deliver("pdf_files", [{"path": "pdf/a.pdf", "content": pdf("one")}])
    catch_up("conversion")
    delete_last_checkpoint_commits(tmp_path / "out")
    deliver(
        "pdf_files",
        [{"path": f"pdf/{name}", "content": b""} for name in ("b.pdf", "c.md")],
    )
    assert collect_sorted_tuples(catch_up("conversion"), "text_path", "ok", "text") == [
        ("txt/a.txt", True, "one\n\n"),
        ("txt/b.txt", False, None),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/failures"), "path"
    ) == [("pdf/b.pdf",)]


def test_document_is_emitted_updated_and_retracted(spark, tmp_path, deliver, catch_up):
    def process_page(page_no, page_count, page_text, day=4):
        page = {"page_no": page_no, "page_count": page_count, "page_text": page_text}
        deliver(
            "pdf_pages", [{"path": "a", "decoded_at": NOON.replace(day=day), **page}]
        )
        return collect_sorted_tuples(catch_up("pages"), "text")

    assert process_page(2, 2, "two") == []
    assert collect_sorted_tuples(pages.read_incomplete(spark, f"{tmp_path}/out")) == [
        ("a", 2, [1])
    ]
    assert process_page(1, 2, "one") == [("one\ntwo\n",)]
    assert process_page(2, 2, None, day=5) == [("one\n",)]
    assert process_page(1, 3, "older", day=1) == []


def test_state_stores_only_latest_text_per_page(spark, tmp_path, deliver, catch_up):
    for day in (5, 7, 6):
        page = {"page_no": 1, "page_count": 1, "page_text": f"day {day}"}
        deliver(
            "pdf_pages", [{"path": "a", "decoded_at": NOON.replace(day=day), **page}]
        )
        catch_up("pages")
    state_df = spark.read.load(f"{tmp_path}/out/checkpoint", "statestore")
    assert collect_sorted_tuples(state_df.select("value.groupState.texts")) == [
        (["day 7"],)
    ]


def test_stateful_udf_receives_only_two_columns(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pages, "upsert", lambda df, *_: df)
    documents_df = pages.start_assembly(spark.range(0), str(tmp_path))
    plan = documents_df._jdf.queryExecution().analyzed().toString()
    assert len(re.search(r"_keep_latest\((.*?)\)", plan)[1].split(",")) == 2


def test_edge_case_pages_are_assembled_across_batches(
    spark, tmp_path, deliver, catch_up
):
    def process_pages(day, *page_rows):
        columns = "path", "page_no", "page_count", "page_text"
        metadata = {"decoded_at": NOON.replace(day=day)}
        deliver("pdf_pages", [dict(zip(columns, row)) | metadata for row in page_rows])
        return collect_sorted_tuples(catch_up("pages"))

    assert process_pages(3) == []
    assert process_pages(
        4,
        (None, 1, 1, "no path"),
        ("blank", 1, 2, None),
        ("blank", 2, 2, ""),
        ("gap", 2, 3, "two"),
        ("no count", 1, None, " "),
        ("no number", None, 0, "é"),
        *[("twice", 1, 1, "one")] * 2,
    ) == [
        (None, 1, "no path\n"),
        ("blank", 2, ""),
        ("no count", None, " \n"),
        ("no number", 0, "é\n"),
        ("twice", 1, "one\n"),
    ]
    updated_rows = process_pages(
        5, (None, 1, 1, None), ("twice", 7, 1, "beyond"), ("twice", 0, 0, "cover")
    )
    assert (updated_rows[0], updated_rows[-1]) == (
        (None, 1, ""),
        ("twice", 1, "cover\none\nbeyond\n"),
    )
    assert collect_sorted_tuples(pages.read_incomplete(spark, f"{tmp_path}/out")) == [
        ("gap", 3, [1, 3])
    ]


def test_every_incomplete_document_is_stored(spark, tmp_path, deliver, configured):
    deliver(
        "pdf_pages",
        [{"path": f"{n:03}", "page_no": 1, "page_count": 2} for n in range(250)],
    )
    with configured({OUTPUT_SETTING: f"{tmp_path}/out"}):
        assert stream_assemble_pages(spark, str(tmp_path)).isEmpty()
    incomplete_df = read_table(spark, f"{tmp_path}/out/incomplete_documents")
    assert collect_sorted_tuples(incomplete_df) == [
        (f"{n:03}", 2, [2]) for n in range(250)
    ]


def test_log_compaction_limits_directories_scanned(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_FACTOR", 3)
    for batch_id in [*range(9), 8, *range(9, 13)]:
        batch_df = spark.range(batch_id % 5, batch_id % 5 + 2).selectExpr(
            "id", f"{batch_id} AS value"
        )
        tables.log_batch(batch_df, f"{tmp_path}/rows", batch_id, ["id"])
    upserted_df = tables.read_upserted(
        spark, str(tmp_path), "id bigint, value int", ["id"]
    )
    assert collect_sorted_tuples(upserted_df) == [
        (0, 10),
        (1, 11),
        (2, 12),
        (3, 12),
        (4, 9),
        (5, 9),
    ]
    assert len({path.rpartition("/")[0] for path in upserted_df.inputFiles()}) == 3


def test_small_batch_avoids_full_scan_of_truth_log(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_FACTOR", 2)
    for batch_id in range(2):
        truth_df = spark.range(batch_id, 400_000, 2).selectExpr(
            "xxhash64(string(id)) AS bucket",
            "id AS truth_id",
            "string(id) AS load_key",
            "array('') AS expected",
        )
        tables.log_batch(
            truth_df, f"{tmp_path}/truth", batch_id, ["bucket", "truth_id"]
        )
    candidates_df = validation.read_candidate_truth(
        spark, str(tmp_path), 2, spark.sql("SELECT '7' load_key")
    )
    with stage_totals(spark) as metrics:
        assert [row.truth_id for row in candidates_df.collect()] == [7]
    assert 0 < metrics["rows_read"] < 50_000


def test_backlog_is_processed_in_bounded_batches(tmp_path, deliver, catch_up):
    for name in "abc":
        deliver("pdf_files", [{"path": f"pdf/{name}.pdf", "content": pdf(name)}])
    assert catch_up("conversion", bytes_per_batch=1).count() == 3
    assert len(list(tmp_path.glob("out/texts/batch=*"))) == 3


def test_validation_result_is_updated_when_target_changes(deliver, catch_up):
    def process_load(table, source_file):
        deliver(table, [{"source_file": source_file, "loadconfirmationnumber": "7"}])
        return collect_sorted_tuples(
            catch_up("validation"), "target_file", "status", "failed_fields"
        )

    deliver("stored_loads", [])
    assert process_load("keyed_loads", "b") == [(None, "missing_record", 41)]
    assert process_load("stored_loads", "b") == [("b", "match", 0)]
    assert process_load("stored_loads", "c") == [("b", "match", 0)]
    assert process_load("stored_loads", "a") == [("a", "mismatch", 1)]


def test_chained_queries_keep_running_with_processing_time_trigger(
    spark, tmp_path, deliver, catch_up
):
    page = {"path": "a", "page_count": 2, "page_text": "x"}
    deliver("pdf_pages", [page | {"page_no": 1}])
    stream_thread = threading.Thread(
        target=lambda: catch_up("pages", interval="1 second")
    )
    stream_thread.start()
    try:
        deliver("pdf_pages", [page | {"page_no": 2}])
        deadline = time.monotonic() + 60
        while not (
            complete_documents := collect_sorted_tuples(
                pages.read_complete(spark, f"{tmp_path}/out")
            )
        ):
            assert time.monotonic() < deadline
            time.sleep(0.5)
    finally:
        for query in spark.streams.active[:1]:
            query.stop()
        stream_thread.join()
    assert complete_documents == [("a", 2, "x\nx\n")] and not spark.streams.active
