"""Conversion jobs over file tables. The damaged files are made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import Counter
from datetime import timedelta
from itertools import chain
from urllib.parse import quote, unquote

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import count

from haulsheet.jobs import convert
from haulsheet.jobs.reporting import GateFailed
from haulsheet.operators import conversion, inventory
from haulsheet.plans import files as plans
from haulsheet.plans.streams import stream_convert_pdfs
from haulsheet.sources.decoders import plain_pages
from haulsheet.sources.files import write_texts
from haulsheet.sources.pdf import page_spans
from haulsheet.sources.tables import read_table
from haulsheet.sources.workspace import OUTPUT_SETTING, materialize_with
from tests.samples import BROKERS, CONFIRMATION, pdf
from tests.support import (
    NOON,
    assert_same_rows,
    run_reference_sql,
    data_dir,
    create_df,
    read_rows,
    collect_sorted_tuples,
    write_dataset,
)

INPUT_FILES = {
    "pdf/source=A/a.PDF": b"broken",
    "pdf/source=A/a.Pdf": pdf("**one**", "", "two"),
    "pdf/source=A/a.pdf": pdf("loser"),
    "pdf/source=A/notes.md": pdf("ignored"),
    "pdf/source=A/sub/.b 100%.v2.pdf": pdf("é"),
    "pdf/source=B/blank.pdf": pdf(""),
    "pdf/source=C/empty.pdf": b"",
}


def create_pdf_files_df(spark, files, **columns):
    rows = [
        {
            "path": path,
            "source": path.partition("=")[2][:1],
            "content": content,
            **columns,
        }
        for path, content in files.items()
    ]
    return create_df(spark, "pdf_files", rows)


def read_directory_tree(folder):
    return {
        str(p.relative_to(folder)): p.read_text()
        for p in folder.rglob("*")
        if p.is_file()
    }


def test_text_output_mirrors_input_directory_structure(spark, tmp_path):
    (tmp_path / "txt/source=A").mkdir(parents=True)
    (tmp_path / "txt/source=A/a.txt").write_text(
        "a much longer text from a stopped run"
    )
    result = convert.convert_files(
        create_pdf_files_df(spark, INPUT_FILES), f"file:{tmp_path}"
    )
    assert read_directory_tree(tmp_path) == {
        "txt/source=A/a.txt": "**one**\n\ntwo\n\n",
        "txt/source=A/sub/.b 100%.v2.txt": "é\n\n",
        "txt/source=B/blank.txt": "",
    }
    assert [path.name for path in tmp_path.iterdir()] == ["txt"]
    assert result.converted == 3
    assert collect_sorted_tuples(result.outcomes, "ok", "written", "collides") == [
        (False, False, True),
        (True, True, True),
        (True, False, True),
        (True, True, False),
        (True, True, False),
        (False, False, False),
    ]


def test_write_failures_are_reported(spark, tmp_path):
    (tmp_path / "out/txt/taken.txt").mkdir(parents=True)
    files = {f"pdf/{name}.pdf": pdf("x") for name in ("../../escape", "fine", "taken")}
    result = convert.convert_files(
        create_pdf_files_df(spark, files), str(tmp_path / "out"), plain_pages
    )
    outcomes = collect_sorted_tuples(result.outcomes, "written", "error")
    assert [(written, bool(error)) for written, error in outcomes] == [
        (0, 1),
        (1, 0),
        (0, 1),
    ]
    assert read_directory_tree(tmp_path) == {"out/txt/fine.txt": "x\n"}


def test_retried_tasks_write_complete_files(spark, tmp_path):
    def fail_first_attempt(batches):
        yield next(batches)
        if TaskContext.get().attemptNumber() == 0:
            raise MemoryError("made up for the test")
        yield from batches

    texts_df = spark.range(40, numPartitions=2).selectExpr(
        "concat(id, '.txt') AS text_path",
        "repeat('x', int(id)) AS text",
        "true AS written",
    )
    written_df = write_texts(texts_df, str(tmp_path))
    _, metrics = materialize_with(
        written_df.mapInArrow(fail_first_attempt, written_df.schema), rows=count("*")
    )
    assert metrics == {"rows": 40}
    assert read_directory_tree(tmp_path) == {f"{n}.txt": "x" * n for n in range(40)}


def test_missing_library_fails_job(spark):
    def decoder(_):
        raise ImportError("no such decoder")

    with pytest.raises(PythonException, match="no such decoder"):
        conversion.convert_pdfs(
            create_pdf_files_df(spark, INPUT_FILES), decoder
        ).collect()


@pytest.mark.parametrize(
    "plan", [plans.conversion_gate, plans.decode_pdf_pages, plans.resume_conversion]
)
def test_all_failed_files_are_recorded(spark, tmp_path, configured, plan):
    corrupt_files = [
        {"path": f"pdf/{n:03}.pdf", "content": b"broken"} for n in range(250)
    ]
    with configured({OUTPUT_SETTING: str(tmp_path)}):
        plan(spark, write_dataset(tmp_path / "data", pdf_files=corrupt_files))
    assert collect_sorted_tuples(
        read_table(spark, f"{tmp_path}/failed_files"), "path", "error"
    ) == [
        (file["path"], "the file does not start with %PDF-") for file in corrupt_files
    ]


def test_quality_gate_reports_counts_for_every_source(spark, tmp_path):
    input_dfs = create_pdf_files_df(spark, INPUT_FILES), create_df(
        spark, "brokers", BROKERS
    )
    counts_df = convert.check_sources(*input_dfs, str(tmp_path))
    assert collect_sorted_tuples(counts_df) == [
        ("A", 5, 1, 1, 3, 0, True),
        ("ACME", 0, 0, 0, 0, 0, False),
        ("B", 1, 0, 0, 1, 1, True),
        ("C", 1, 0, 1, 0, 0, False),
    ]
    with pytest.raises(GateFailed, match="2 sources"):
        convert.require_all_sources_converted(counts_df)


def test_resume_skips_up_to_date_files(spark, tmp_path, tmp_path_factory):
    decode_count = spark.sparkContext.accumulator(0)

    def decode_and_count(content):
        decode_count.add(1)
        return [
            "".join(f"{span.text}\n" for span in page) for page in page_spans(content)
        ]

    pdfs = {
        f"pdf/{name}.pdf": pdf(name) for name in ("empty", "kept", "missing", "stale")
    }
    pdfs |= {"pdf/bad.pdf": b"", "pdf/worse.pdf": b""}
    current_df = create_pdf_files_df(
        spark, {"txt/kept.txt": b"old", "txt/empty.txt": b"", "txt/z.txt": b"x"}
    )
    stale_metadata = {"modificationtime": NOON - timedelta(seconds=1)}
    stale_df = create_pdf_files_df(
        spark, {"txt/stale.txt": b"old", "txt/bad.txt": b"old"}, **stale_metadata
    )
    failures_dir = str(tmp_path_factory.mktemp("failed"))
    actions_df = convert.resume_conversion(
        create_pdf_files_df(spark, pdfs),
        current_df.union(stale_df),
        str(tmp_path),
        failures_dir,
        decode_and_count,
    )

    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected_files = {
        f"txt/{name}.txt": f"{name}\n\n" for name in ("empty", "missing", "stale")
    }
    assert set(collect_sorted_tuples(actions_df)) == {
        *((path, "converted", sha256(text)) for path, text in expected_files.items()),
        ("txt/kept.txt", "kept", sha256("old")),
        ("txt/bad.txt", "failed", sha256("old")),
        ("txt/worse.txt", "failed", None),
    }
    assert read_directory_tree(tmp_path) == expected_files
    assert decode_count.value == 5


def test_text_scan_reads_only_visible_text_files_in_source_folder(spark):
    names = ("a b#.txt", "A.TXT", "_a.txt", ".a.txt", "sub/a.txt", "a.txt.tmp")
    files = {f"txt/source=A/{name}": b"\xef\xbb\xbfx\r\n" for name in names}
    documents_df = inventory.text_documents(
        create_pdf_files_df(spark, files | {"txt/source=A/e.txt": b""})
    )
    assert collect_sorted_tuples(documents_df) == [
        ("txt/source=A/a%20b%23.txt", "A", "\ufeffx\r\n")
    ]


def test_invalid_utf8_is_replaced_per_unicode_standard(spark):
    rng = random.Random(1)
    byte_values = b"A\x80\x8f\x90\xa0\xbf\xc0\xc2\xe0\xed\xef\xf0\xf4\xff"
    files = {
        f"txt/source=A/{n:04}.txt": bytes(rng.choices(byte_values, k=6))
        for n in range(2000)
    }
    documents_df = inventory.text_documents(create_pdf_files_df(spark, files))
    assert collect_sorted_tuples(documents_df, "text") == [
        (raw.decode(errors="replace"),) for raw in files.values()
    ]


def test_converters_are_compared_field_by_field(spark):
    pages = {
        "same": CONFIRMATION,
        "joined": "Pickup #1\nAddress #1: 9 ELM ST\nCity: NEW\nTOWN, ME\nCustomer: A\nB",
    }
    files = {f"pdf/source=A/{name}.pdf": pdf(page) for name, page in pages.items()}
    files_df = create_pdf_files_df(spark, files | {"pdf/source=B/bad.pdf": b""})
    rows = collect_sorted_tuples(
        conversion.converter_agreement(files_df, create_df(spark, "brokers", BROKERS))
    )
    counts = {field: tuple(outcome_counts) for _, field, *outcome_counts in rows}
    assert len(rows) == 61 and {
        sum(outcome_counts) for outcome_counts in counts.values()
    } == {2}
    assert counts["totalcarrierpay"] == (1, 1, 0, 0, 0)
    assert counts["pickup_address_1"] == (0, 1, 1, 0, 0)
    assert counts["pickup_customer_1"] == (0, 1, 0, 1, 0)
    assert counts["pickup_city_1"] == (0, 1, 0, 0, 1)


def decode_pdf_string(font_id, raw_text):
    return font_id == b"2", raw_text.decode("unicode_escape").encode("latin-1").decode(
        "cp1252"
    )


def extract_pdf_lines(content):
    """Parse a simple PDF via its xref table, returning each page as lines of (bold, text) spans."""
    is_complete = content.startswith(b"%PDF-") and content.endswith(b"%%EOF\n")
    if not is_complete or b"/Encrypt" in content:
        return None
    offsets = [None, *map(int, re.findall(rb"(\d{10}) \d{5} n", content))]
    pages = []
    for page_id in re.findall(
        rb"(\d+) 0 R", re.search(rb"/Kids \[(.*?)\]", content)[1]
    ):
        stream_id = re.search(rb"/Contents (\d+)", content[offsets[int(page_id)] :])[1]
        header, _, remainder = content[offsets[int(stream_id)] :].partition(b"stream\n")
        data = remainder[: int(re.search(rb"/Length (\d+)", header)[1])]
        try:
            data = zlib.decompress(data) if b"Flate" in header else data
        except zlib.error:
            return None
        data = re.sub(rb"\\([()\\])", lambda match: b"\\%03o" % match[1][0], data)
        lines = (
            re.findall(rb"/F(\d) \d+ Tf \((.*?)\)", line) for line in data.split(b"\n")
        )
        pages.append(
            [[decode_pdf_string(*span) for span in line] for line in lines if line]
        )
    return pages


@pytest.fixture(scope="module")
def sample_pdfs():
    files = read_rows(data_dir("sf0.01"), "pdf_files")
    pdfs = (file for file in files if file["path"].lower().endswith(".pdf"))
    return {file["path"]: extract_pdf_lines(file["content"]) for file in pdfs}


def rendered(line, mark=""):
    return "".join(mark * is_bold + text + mark * is_bold for is_bold, text in line)


@pytest.mark.parametrize(
    ("plan", "mark", "ending"),
    [
        (plans.convert_pdfs_to_markdown, "**", "\n\n"),
        (plans.convert_pdfs_to_text, "", "\n"),
        (stream_convert_pdfs, "**", "\n\n"),
    ],
)
def test_converts_sample_pdfs(spark, sample_pdfs, plan, mark, ending):
    expected = {
        path: pages
        and "".join(rendered(line, mark) + ending for page in pages for line in page)
        for path, pages in sample_pdfs.items()
    }
    rows = collect_sorted_tuples(
        plan(spark, data_dir("sf0.01")), "path", "text", "ok", "error"
    )
    assert [row[:2] for row in rows] == sorted(expected.items())
    assert all(
        ok == (text is not None) == (error is None) for _, text, ok, error in rows
    )


def test_decodes_sample_pdfs_page_by_page(spark, sample_pdfs):
    assert collect_sorted_tuples(plans.decode_pdf_pages(spark, data_dir("sf0.01"))) == [
        (path, page_number, len(pages), "\n".join(map(rendered, page)))
        for path, pages in sorted(sample_pdfs.items())
        for page_number, page in enumerate(pages or [], start=1)
    ]


def test_layout_conversion_preserves_all_words_in_sample_pdfs(spark, sample_pdfs):
    converted = collect_sorted_tuples(
        plans.convert_complex_pdfs(spark, data_dir("sf0.01")), "path", "text"
    )
    assert {
        path: (text or "").replace("**", "").split() for path, text in converted
    } == {
        path: [
            word
            for page in pages or []
            for line in page
            for word in rendered(line).split()
        ]
        for path, pages in sample_pdfs.items()
    }


def test_sample_status_counts_match_quality_gate_totals(spark, sample_pdfs):
    expected = Counter(
        "failed" if pages is None else "converted" if any(pages) else "blank"
        for pages in sample_pdfs.values()
    )
    statuses_df = plans.conversion_status(spark, data_dir("sf0.01")).filter(
        "status != 'ignored'"
    )
    assert dict(statuses_df.groupBy("status").count().collect()) == expected
    source_counts_df = plans.conversion_gate(spark, data_dir("sf0.01"))
    totals_df = source_counts_df.selectExpr(
        "sum(failed) AS failed",
        "sum(converted - blank) AS converted",
        "sum(blank) AS blank",
    )
    assert totals_df.first().asDict() == expected


def test_resume_conversion_on_sample_data(spark, sample_pdfs):
    folder = data_dir("sf0.01")
    existing_files = {
        file["path"]: file["content"] for file in read_rows(folder, "text_files")
    }
    converted_texts = render_markdown_texts(sample_pdfs)
    expected = []
    for row in run_reference_sql("reconcile_file_trees", folder).to_pylist():
        path = row["text_path"]
        action = "kept"
        content = existing_files.get(row["text_path"])
        if row["status"] != "current":
            action = "converted" if path in converted_texts else "failed"
            content = (
                converted_texts[path].encode() if path in converted_texts else content
            )
        if row["pdfs"]:
            digest = None if content is None else hashlib.sha256(content).hexdigest()
            expected.append((path, action, digest))
    assert collect_sorted_tuples(plans.resume_conversion(spark, folder)) == sorted(
        expected
    )


def test_scan_text_folders_on_sample_data(spark):
    expected = [
        (file["path"], file["source"], file["content"].decode(errors="replace"))
        for file in read_rows(data_dir("sf0.01"), "text_files")
        if file["content"]
        and re.fullmatch(r"[^/]+/[^/]+/[^/._][^/]*\.txt", file["path"])
    ]
    actual = collect_sorted_tuples(plans.scan_text_folders(spark, data_dir("sf0.01")))
    assert sorted((unquote(path), *rest) for path, *rest in actual) == sorted(expected)


def test_converter_agreement_on_sample_pdfs(spark, tmp_path, sample_pdfs):
    brokers = read_rows(data_dir("sf0.01"), "brokers")
    source_by_path = {
        file["path"]: file["source"]
        for file in read_rows(data_dir("sf0.01"), "pdf_files")
    }

    def extract_values(text_format, mark, ending):
        documents = [
            {
                "source_file": path,
                "source": source_by_path[path],
                "text": "".join(
                    rendered(line, mark) + ending for line in chain(*pages)
                ),
            }
            for path, pages in sample_pdfs.items()
            if pages is not None
        ]
        folder = write_dataset(
            tmp_path / text_format, load_texts=documents, brokers=brokers
        )
        rows = run_reference_sql("extracted_values", folder).to_pylist()
        return {(row["source_file"], row["field"]): row["value"] for row in rows}

    plain_values = extract_values("plain", "", "\n")
    expected = Counter()
    for (path, field), markdown_value in extract_values(
        "markdown", "**", "\n\n"
    ).items():
        plain_value = plain_values[path, field]
        if markdown_value == plain_value:
            outcome = "same" if markdown_value else "both_blank"
        else:
            outcome = (
                "plain_only"
                if not markdown_value
                else "different" if plain_value else "markdown_only"
            )
        expected[source_by_path[path], field, outcome] += 1
    agreement_df = plans.converter_agreement(spark, data_dir("sf0.01"))
    counts_df = agreement_df.unpivot(
        ["source", "field"], None, "outcome", "files"
    ).filter("files > 0")
    assert {row[:3]: row.files for row in counts_df.collect()} == expected


def write_reference_loads_dataset(tmp_path, texts_by_path, keyed_loads):
    """Write a dataset of ground-truth records and loads extracted by the reference SQL."""
    rows = [
        {
            "source_file": url_encode_path(path),
            "source": re.search("=([^/]*)", path)[1],
            "text": text,
        }
        for path, text in texts_by_path.items()
    ]
    brokers = read_rows(data_dir("sf0.01"), "brokers")
    records = {row["source_file"]: {"source_file": row["source_file"]} for row in rows}
    texts_dir = write_dataset(tmp_path / "texts", load_texts=rows, brokers=brokers)
    for field_row in run_reference_sql("extracted_values", texts_dir).to_pylist():
        records[field_row["source_file"]][field_row["field"]] = field_row["value"]
    loads = list(records.values())
    return write_dataset(
        tmp_path / "loads", stored_loads=loads, keyed_loads=keyed_loads
    )


def url_encode_path(path):
    return "".join(quote(c, safe="/!*'():@&=+$,;") if c.isascii() else c for c in path)


def render_markdown_texts(sample_pdfs):
    return {
        f"txt{path[3:-4]}.txt": "".join(
            rendered(line, "**") + "\n\n" for line in chain(*pages)
        )
        for path, pages in sorted(sample_pdfs.items(), reverse=True)
        if pages is not None
    }


def test_sample_pdf_ingestion_matches_reference_report(spark, tmp_path, sample_pdfs):
    truth_records = read_rows(data_dir("sf0.01"), "keyed_loads")
    loads_dir = write_reference_loads_dataset(
        tmp_path, render_markdown_texts(sample_pdfs), truth_records
    )
    expected = run_reference_sql("validate_loads", loads_dir)
    assert expected["status"].to_pylist().count("match") > 41 * 5
    assert_same_rows(plans.ingest_confirmations(spark, data_dir("sf0.01")), expected)


def test_rebuilds_loads_for_largest_sample_source(spark, tmp_path, sample_pdfs):
    folder = data_dir("sf0.01")
    file_counts = Counter(file["source"] for file in read_rows(folder, "pdf_files"))
    source = min(file_counts, key=lambda name: (-file_counts[name], name))
    source_prefix = f"txt/source={source}/"
    converted_texts = render_markdown_texts(sample_pdfs)
    files = read_rows(folder, "text_files")
    all_texts = {
        file["path"]: file["content"].decode(errors="replace") for file in files
    } | converted_texts
    visible_pattern = re.compile(re.escape(source_prefix) + r"[^/._][^/]*\.txt")
    documents = {
        path: text
        for path, text in all_texts.items()
        if text and visible_pattern.fullmatch(path)
    }
    truth_records = [
        record
        for record in read_rows(folder, "keyed_loads")
        if (record["source_file"] or "")
        .strip()
        .lower()
        .startswith(url_encode_path(source_prefix).lower())
    ]
    loads_dir = write_reference_loads_dataset(tmp_path, documents, truth_records)
    record_counts = Counter()
    failed_field_counts = Counter()
    for result in run_reference_sql("stream_validate_loads", loads_dir).to_pylist():
        record_counts[result["target_file"]] += 1
        failed_field_counts[result["target_file"]] += result["failed_fields"]
    expected = [
        (name, source, unquote(name) in converted_texts, load["loadconfirmationnumber"])
        + (
            load["totalcarrierpay"],
            record_counts[name],
            failed_field_counts[name],
            record_counts[None],
        )
        for load in read_rows(loads_dir, "stored_loads")
        for name in [load["source_file"]]
    ]
    assert {row[2] for row in expected} == {True, False}
    assert collect_sorted_tuples(plans.rebuild_source_loads(spark, folder)) == sorted(
        expected
    )
