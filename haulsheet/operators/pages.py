"""Document assembly from a decoder's page log.

The log has ``path, page_no, page_count, decoded_at, page_text`` and may have duplicate or missing
pages. It is always deduplicated first, so each document collects at most one row per page.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    collect_list,
    concat,
    expr,
    lit,
    max_by,
    sha2,
    size,
    sort_array,
    transform,
)

from haulsheet.functions.text import null_to_empty


def join_pages(pages: Column) -> Column:
    """Concatenate page texts in order, each followed by LF. Null and empty pages are skipped."""
    non_empty_pages = F.filter(pages, lambda page: page != "")
    return array_join(
        transform(non_empty_pages, lambda page: concat(page, lit("\n"))), ""
    )


def missing_pages(present: Column) -> Column:
    """Return the page numbers from 1 to the row's ``page_count`` that are not in ``present``."""
    expected = expr("if(page_count > 0, sequence(1, page_count), array())")
    return array_except(expected, present)


def latest_decodes(pages: DataFrame) -> DataFrame:
    """Deduplicate the log to one row per page, keeping its latest text and maximum page count."""
    return pages.groupBy("path", "page_no").agg(
        F.max("page_count").alias("page_count"),
        F.max("decoded_at").alias("decoded_at"),
        max_by("page_text", "decoded_at").alias("page_text"),
    )


def assemble_pages(pages: DataFrame) -> DataFrame:
    """Build each document's text from the latest decode of each page, ignoring missing pages."""
    return (
        latest_decodes(pages)
        .groupBy("path")
        .agg(
            expr(
                "sort_array(collect_list(struct(page_no, page_text))).page_text AS texts"
            )
        )
        .select(
            "path",
            join_pages(col("texts")).alias("text"),
            size("texts").alias("pages"),
            expr("size(filter(texts, text -> text != ''))").alias("text_pages"),
        )
    )


def page_completeness(pages: DataFrame) -> DataFrame:
    """Report each document's missing pages and conflicting decodes without shuffling page text."""
    hashed_pages = pages.withColumn("digest", sha2(null_to_empty("page_text"), 256))
    per_page = hashed_pages.groupBy("path", "page_no").agg(
        F.max("page_count").alias("page_count"),
        expr("if(min(digest) != max(digest), page_no, NULL)").alias("conflict"),
    )
    return (
        per_page.groupBy("path")
        .agg(
            F.max("page_count").alias("page_count"),
            collect_list("page_no").alias("present"),
            sort_array(collect_list("conflict")).alias("conflicting_pages"),
        )
        .withColumn("missing_pages", missing_pages(col("present")))
        .select("path", "page_count", "missing_pages", "conflicting_pages")
        .withColumn("complete", size("missing_pages") == 0)
    )
