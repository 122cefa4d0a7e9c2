"""Decoders that convert PDF bytes to per-page text and raise on invalid files.

Every conversion takes its decoder as an argument. The built-in decoders need no extra dependencies:
Python only extracts the text spans, and Spark builds, sorts and renders the lines. The others are
plain functions that import their library on the executor.
"""

import io
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from haulsheet.functions.expressions import bind

SPANS_SCHEMA = """
    array<array<struct<text_object: int, x: double, y: double, size: double, bold: boolean,
                       text: string>>>
"""

# Maximum vertical offset, as a fraction of font size, for a span to stay on the same line.
LINE_TOLERANCE = 0.4


@dataclass(frozen=True)
class SpanDecoder:
    """A decoder defined as an expression over a ``SPANS_SCHEMA`` column, so it needs no shuffle."""

    render: Callable[[Column], Column]


Decoder = SpanDecoder | Callable[[bytes], list[str]]


def _line_starts(page: Column) -> Column:
    """Return the indices of spans that start a line, based on text object and vertical offset."""

    def append_if_new_line(acc: Column, i: Column) -> Column:
        span = page[i]
        first_span = get(page, try_element_at(acc, lit(-1)))
        same_baseline = F.abs(span.y - first_span.y) <= LINE_TOLERANCE * span.size
        same_line = (span.text_object == first_span.text_object) & same_baseline
        return when(same_line, acc).otherwise(concat(acc, array(i)))

    return aggregate(
        transform(page, lambda _, i: i), array().cast("array<int>"), append_if_new_line
    )


def _page_text(page: Column, bold_marker: str, line_end: str) -> Column:
    """Render the lines of a page's text objects, sorted top to bottom, then left to right."""

    def format_span(span: Column) -> Column:
        bold_text = concat(lit(bold_marker), span.text, lit(bold_marker))
        return when(span.bold, bold_text).otherwise(span.text)

    def build_line(start: Column, next_start: Column) -> Column:
        spans = F.slice(page, start + 1, coalesce(next_start, size(page)) - start)
        text = concat(array_join(transform(spans, format_span), ""), lit(line_end))
        sort_keys = (
            (-page[start].y).alias("depth"),
            page[start].x.alias("x"),
            start.alias("shown"),
        )
        return struct(*sort_keys, text.alias("text"))

    def build_lines(starts: Column) -> Column:
        return transform(starts, lambda start, i: build_line(start, get(starts, i + 1)))

    return array_join(sort_array(bind(_line_starts(page), build_lines))["text"], "\n")


@SpanDecoder
def plain_pages(pages: Column) -> Column:
    """Render pages as plain text, with one output line per PDF line."""
    return transform(pages, lambda page: _page_text(page, "", ""))


@SpanDecoder
def markdown_pages(pages: Column) -> Column:
    """Render pages as Markdown, with one paragraph per line and bold spans wrapped in ``**``."""
    return transform(pages, lambda page: _page_text(page, "**", "\n"))


@SpanDecoder
def markdown_and_plain_pages(pages: Column) -> Column:
    """Render both Markdown and plain text from a single parse of the file."""
    return array(markdown_pages.render(pages), plain_pages.render(pages))


def pdfplumber_pages(content: bytes) -> list[str]:
    """Extract plain text per page with the optional ``pdfplumber`` package."""
    import pdfplumber

    with pdfplumber.open(io.BytesIO(content)) as document:
        return [page.extract_text() or "" for page in document.pages]


def pymupdf_pages(content: bytes) -> list[str]:
    """Render the whole file as one Markdown page with the optional ``pymupdf4llm`` package."""
    import pymupdf
    import pymupdf4llm

    with pymupdf.open(stream=content, filetype="pdf") as document:
        return [pymupdf4llm.to_markdown(document).removesuffix("\n")]


MARKDOWN_DECODERS: dict[str, Decoder] = {
    "markdown": markdown_pages,
    "pymupdf": pymupdf_pages,
}
DECODERS = MARKDOWN_DECODERS | {"plain": plain_pages, "pdfplumber": pdfplumber_pages}
