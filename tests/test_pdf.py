"""Reading strings from PDFs. The damaged files are made up for the tests."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulsheet.operators.conversion import decode_pdfs
from haulsheet.operators.layout import convert_with_layout
from haulsheet.sources.decoders import DECODERS, markdown_pages, plain_pages
from haulsheet.sources.pdf import UnreadablePdf, page_spans
from tests.samples import (
    pdf,
    build_pdf_from_objects,
    build_pdf_from_streams,
    shown,
    build_stream_object,
)
from tests.support import create_df, get_executed_plan, collect_sorted_tuples

PDF_SYNTAX_TOKENS = [
    *"()\\%é€",
    "ET",
    " Tj",
    "endstream",
    "endobj",
    "1 0 obj",
    "trailer /Encrypt",
]
LINES = st.lists(st.sampled_from(PDF_SYNTAX_TOKENS), min_size=1).map("".join)


def decoded(spark, content, decoder):
    files_df = create_df(
        spark, "pdf_files", [{"path": "pdf/a.pdf", "content": content}]
    )
    return decode_pdfs(files_df.coalesce(1), decoder)


def read(spark, content, decoder=plain_pages):
    return decoded(spark, content, decoder).first().decoded


@pytest.mark.parametrize("decoder", [plain_pages, markdown_pages])
def test_spark_assembles_lines_from_spans_without_shuffle(spark, decoder):
    plan = get_executed_plan(decoded(spark, pdf("one\ntwo"), decoder))
    downstream_plan, _ = plan.split("MapInArrow")
    assert "sort_array" in downstream_plan and "Exchange" not in downstream_plan


def test_splits_lines_by_vertical_offset_from_first_span(spark):
    descending_stream = (
        b"BT /F1 10 Tf 50 700 Td (a) Tj 9 -3 Td (b) Tj 9 -3 Td (c) Tj 9 -3 Td (d) Tj ET"
    )
    assert read(
        spark, build_pdf_from_streams(descending_stream, shown("z") + shown("y"))
    ) == ["ab\ncd", "z\ny"]


@settings(database=None, deadline=None)
@given(st.lists(st.lists(LINES, max_size=4).map("\n".join), max_size=4), st.booleans())
def test_page_text_round_trips(spark, pages, deflate):
    assert read(spark, pdf(*pages, deflate=deflate)) == pages


@pytest.mark.parametrize("length", [b"7", b"9999", b"8 0 R"])
def test_reads_full_stream_regardless_of_declared_length(spark, length):
    assert read(spark, re.sub(rb"(?<=/Length )\d+", length, pdf("one\ntwo"))) == [
        "one\ntwo"
    ]


def test_markdown_preserves_bold_text(spark):
    content = pdf("**Trip #:** 7\nend", "")
    assert read(spark, content, markdown_pages) == ["**Trip #:** 7\n\nend\n", ""]


@pytest.mark.parametrize(
    ("stream", "expected"),
    [
        (rb"BT (a(b)c\n\7\101\q\ " + b"\\\nd) Tj ET", "a(b)c\n\aAq d"),
        (b"BT [(W) 80 (e) -300 (go)] TJ <2 14> Tj ET", "We go!@"),
        (b"% (not shown) Tj\nBT ET /P <</MCID 0>> BDC BT (x) Tj ET EMC", "x"),
        (b"q 9 0 0 9 0 0 cm /Im1 Do Q", ""),
    ],
)
def test_parses_string_syntax(spark, stream, expected):
    assert read(spark, build_pdf_from_streams(stream)) == [expected]


@pytest.mark.parametrize(
    ("content", "message"),
    [
        (b"", "does not start"),
        (b" " + pdf("x"), "does not start"),
        (pdf("%%EOF")[:-9], "cut short"),
        (pdf("x", trailer=b"/Encrypt 3 0 R"), "encrypted"),
        (
            pdf("x", "y", deflate=True).replace(b"stream\nx", b"stream\n?", 1),
            "cannot be decoded",
        ),
        (pdf("x").replace(b"/Contents 6", b"/Contents 9"), "cannot be decoded"),
        (pdf("x").replace(b"/Kids [5", b"/Kids [2"), "cannot be decoded"),
        (pdf("x", deflate=True).replace(b"Flate", b"LZW"), "LZWDecode"),
        (build_pdf_from_streams(b"BT (open Tj ET"), "never closed"),
        (b"%PDF-1.4\n%%EOF", "cannot be decoded"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_rejects_unreadable_files(content, message):
    with pytest.raises(UnreadablePdf, match=message):
        page_spans(content)


def test_reads_embedded_font_with_nested_page_tree_in_object_stream():
    packed_objects = [b"<< /Kids [4 0 R] >>", b"<< /Contents [7 0 R 8 0 R] >>"]
    index = b"3 0 4 %d " % len(packed_objects[0])
    cmap = b"""1 beginbfchar <0001> <00660069> endbfchar
        2 beginbfrange <0002> <0004> <03B1> <0005> <0006> [<0021> <D83DDE9A>] endbfrange"""
    content = build_pdf_from_objects(
        {
            1: b"<< /Pages 2 0 R >>",
            2: b"<< /Kids [3 0 R] /Resources << /Font << /C0 5 0 R >> >> >>",
            5: b"<< /BaseFont /ABCDEF+Serif-Bold /ToUnicode 6 0 R >>",
            6: build_stream_object(cmap, deflate=True),
            7: build_stream_object(
                b"2 0 0 2 10 0 cm BT /C0 1 Tf 6 0 0 6 20 300 Tm <00010004> Tj"
            ),
            8: build_stream_object(b"2 TL <00050006> ' ET"),
            9: build_stream_object(
                index + b"".join(packed_objects),
                True,
                b"/Type /ObjStm /First %d" % len(index),
            ),
        }
    )
    assert page_spans(content) == [
        [(1, 50, 600, 12, True, "fiγ"), (1, 50, 576, 12, True, "!\U0001f69a")]
    ]


@pytest.mark.parametrize(
    ("name", "package"), [("pymupdf", "pymupdf4llm"), ("pdfplumber",) * 2]
)
def test_library_decoders(name, package):
    pytest.importorskip(package)
    assert "Trip" in "".join(DECODERS[name](pdf("Trip #: 7")))


def test_splits_and_sorts_lines_by_vertical_position(spark):
    multiline_stream = (
        b"BT /F1 9 Tf 50 700 Td (Trip #: 7) Tj 0 -12 Td (Pay) Tj 9 2 Td (*) Tj ET"
    )
    bottom_up_stream = shown("second", y=600) + shown("first", y=620)
    assert read(spark, build_pdf_from_streams(multiline_stream, bottom_up_stream)) == [
        "Trip #: 7\nPay*",
        "first\nsecond",
    ]


def build_pdf_with_form_xobject(form_stream: bytes) -> bytes:
    return build_pdf_from_objects(
        {
            1: b"<< /Pages 2 0 R >>",
            2: b"<< /Kids [3 0 R] /Resources << /XObject << /Fm1 5 0 R >> >> >>",
            3: b"<< /Contents 4 0 R >>",
            4: build_stream_object(
                shown("below", y=700) + b"q 1 0 0 1 0 400 cm /Fm1 Do Q"
            ),
            5: build_stream_object(
                form_stream, True, b"/Subtype /Form /Matrix [1 0 0 1 0 300]"
            ),
        }
    )


def test_reads_form_xobject_text_at_rendered_position(spark):
    assert read(spark, build_pdf_with_form_xobject(shown("above", y=20))) == [
        "above\nbelow"
    ]
    with pytest.raises(UnreadablePdf):
        page_spans(build_pdf_with_form_xobject(b"/Fm1 Do"))


def test_layout_handles_full_width_lines_empty_cells_and_form_xobjects(spark):
    wide_line = "this opening line runs across the whole width of the page, over both of its columns"
    prose_ops = [shown(wide_line, 50, 742), shown(wide_line, 50, 690)] + [
        shown(f"{side} column has line {n}", x, 730 - 12 * n)
        for n in (1, 2)
        for side, x in (("left", 50), ("right", 320))
    ]
    table_rows = [
        ["Stop", "City", "Zip"],
        ["1", "", "04401"],
        ["", "Reno", ""],
        ["2", "Ocala", "34470"],
    ]
    table_ops = [
        shown(cell, 50 + 100 * col_index, 700 - 12 * row_index)
        for row_index, row in enumerate(table_rows)
        for col_index, cell in enumerate(row)
    ]
    files = [
        build_pdf_from_streams(b"".join(page_ops))
        for page_ops in (prose_ops, table_ops)
    ]
    files.append(build_pdf_with_form_xobject(shown("above", y=20)))
    file_rows = [
        {"path": f"{n}.pdf", "content": content} for n, content in enumerate(files)
    ]
    assert collect_sorted_tuples(
        convert_with_layout(create_df(spark, "pdf_files", file_rows)), "text"
    ) == [
        (
            f"{wide_line}\n\nleft column has line 1\n\nleft column has line 2\n\n"
            f"right column has line 1\n\nright column has line 2\n\n{wide_line}\n\n",
        ),
        ("|Stop|City|Zip|\n|---|---|---|\n|1||04401|\n||Reno||\n|2|Ocala|34470|\n\n",),
        ("above\n\nbelow\n\n",),
    ]


def test_layout_restores_reading_order(spark):
    text_ops = [
        shown("Rate Confirmation", 50, 760, size=18),
        *(shown(f"left column has line {n}", 50, 730 - 12 * n) for n in (1, 2)),
        *(shown(f"right column has line {n}", 320, 724 - 12 * n) for n in (1, 2)),
        shown("Stops", 50, 660, size=13),
        *(
            shown(cell, 50 + 150 * n, 640)
            for n, cell in enumerate(["**Stop**", "**City**"])
        ),
        *(shown(cell, 50 + 150 * n, 626 + n) for n, cell in enumerate(["a|b", "El"])),
        shown("Paso", 212, 627),
        shown("**Total: **$5.00", 50, 600),
    ]
    files = {
        "pdf/a.pdf": build_pdf_from_streams(
            b"".join(reversed(text_ops)), b"", shown("The end")
        ),
        "pdf/b.pdf": pdf(""),
        "pdf/c.pdf": b"",
    }
    file_rows = [{"path": path, "content": content} for path, content in files.items()]
    assert collect_sorted_tuples(
        convert_with_layout(create_df(spark, "pdf_files", file_rows)), "ok", "text"
    ) == [
        (
            True,
            "# Rate Confirmation\n\n"
            "left column has line 1\n\nleft column has line 2\n\n"
            "right column has line 1\n\nright column has line 2\n\n"
            "## Stops\n\n|**Stop**|**City**|\n|---|---|\n|a\\|b|El Paso|\n\n"
            "**Total:** $5.00\n\nThe end\n\n",
        ),
        (True, ""),
        (False, None),
    ]
