"""Layout analysis that converts positioned PDF text spans to Markdown in reading order.

A PDF may draw its text in any order. The decoder only reports each span's position; lines,
headings, columns and tables are inferred here with window functions. Everything before the final
assembly is partitioned by page, so it needs one shuffle and a long document is spread across tasks.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    dense_rank,
    desc,
    expr,
    greatest,
    isnull,
    lag,
    lead,
    least,
    length,
    lit,
    nvl,
    percentile_approx,
    regexp_replace,
    size,
    split,
    struct,
    trim,
    try_divide,
    when,
)
from pyspark.sql.types import DataType

from haulsheet.functions.paths import mirror_path
from haulsheet.operators.conversion import decode_pdfs
from haulsheet.sources.decoders import LINE_TOLERANCE, SPANS_SCHEMA
from haulsheet.sources.pdf import page_spans

PAGE_KEY = ["path", "error", "page_no"]
COLUMN_KEY = [*PAGE_KEY, "band", "column"]

# Distances are multiples of the font size. Glyph widths are not read, so span widths are estimated.
GLYPH_WIDTH = 0.5
CELL_GAP = 1.5

# Minimum font size for each heading level, relative to the page's median font size.
HEADING_SIZES = {"# ": 1.7, "## ": 1.35, "### ": 1.15}

# Side-by-side text is multi-column prose if every column averages at least this many words per
# cell. Otherwise it is a table.
PROSE_WORDS = 4


def _run_id_by_start(is_start: Column, window: WindowSpec) -> Column:
    """Assign run IDs, starting a new run wherever ``is_start`` is true or null."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return count_if(nvl(is_start, lit(True))).over(cumulative_window)


def _run_id_by_change(window: WindowSpec, *columns: str) -> Column:
    """Assign run IDs, starting a new run wherever any of ``columns`` changes."""
    return _run_id_by_start(
        struct(*columns) != lag(struct(*columns)).over(window), window
    )


def _concat_ordered_text(order_by: str, separator: str) -> Column:
    """Concatenate a group's ``text`` values, sorted by ``order_by``."""
    return array_join(
        expr(f"sort_array(collect_list(struct({order_by}, text))).text"), separator
    )


def _merge_spans_into_cells(spans: DataFrame) -> DataFrame:
    """Merge the spans on each line into cells, splitting at wide horizontal gaps."""
    bold_expr = r"if(bold, regexp_replace(text, '(?s)\\S(.*\\S)?', '**$0**'), text)"
    page_window = Window.partitionBy(*PAGE_KEY).orderBy(desc("y"), "x")
    line_window = Window.partitionBy(*PAGE_KEY, "line").orderBy("x", "y")
    y_gap = lag("y").over(page_window) - col("y")
    x_gap = col("x") - lag("right").over(line_window)
    return (
        spans.withColumns({"letters": length("text"), "text": expr(bold_expr)})
        .groupBy(*PAGE_KEY, "y", "x")
        .agg(
            trim(_concat_ordered_text("shown", "")).alias("text"),
            F.max("size").alias("size"),
            expr(f"x + {GLYPH_WIDTH} * sum(letters * size) AS right"),
        )
        .withColumn(
            "line", _run_id_by_start(y_gap > LINE_TOLERANCE * col("size"), page_window)
        )
        .withColumn(
            "cell", _run_id_by_start(x_gap > CELL_GAP * col("size"), line_window)
        )
        .groupBy(*PAGE_KEY, "line", "cell")
        .agg(
            regexp_replace(
                trim(_concat_ordered_text("x", " ")), r"\*\*( ?)\*\*", "$1"
            ).alias("text"),
            F.min("x").alias("x"),
            F.max("y").alias("y"),
            F.max("right").alias("right"),
            F.max("size").alias("size"),
        )
    )


def _strip_index(*partition_cols: str) -> Column:
    """Merge horizontally overlapping cells into vertical strips, numbered from left to right."""
    window = Window.partitionBy(*partition_cols).orderBy("x", "line")
    prev_max_right = F.max("right").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return _run_id_by_start(col("x") > prev_max_right, window)


def _assign_bands(cells: DataFrame) -> DataFrame:
    """Add ``heading`` and ``band``. Bands are split at headings and at lines that span a gutter.

    A gutter is the gap between two horizontally adjacent cells.
    """
    size_ratio = try_divide(
        "size", percentile_approx("size", 0.5).over(Window.partitionBy(*PAGE_KEY))
    )
    heading_prefixes = (
        when(size_ratio >= min_ratio, prefix)
        for prefix, min_ratio in HEADING_SIZES.items()
    )
    reading_order = Window.partitionBy(*PAGE_KEY).orderBy("line", "x")
    start = least("right", lag("right").over(reading_order))
    end = greatest("x", lag("x").over(reading_order))
    is_adjacent = (F.abs(col("y") - lag("y").over(reading_order)) < col("size")) & (
        start < end
    )
    is_only_cell = count("*").over(Window.partitionBy(*PAGE_KEY, "line")) == 1
    crosses_gutter = expr(
        "exists(gutters, gutter -> x < gutter.start AND right > gutter.end)"
    )
    return (
        cells.withColumn("heading", coalesce(*heading_prefixes, lit("")))
        .withColumn("band", _run_id_by_change(reading_order, "heading"))
        .withColumn(
            "gutter", when(is_adjacent, struct(start.alias("start"), end.alias("end")))
        )
        .withColumn(
            "gutters", collect_set("gutter").over(Window.partitionBy(*PAGE_KEY, "band"))
        )
        .withColumn("spanning", is_only_cell & crosses_gutter)
        .withColumn("band", _run_id_by_change(reading_order, "heading", "spanning"))
    )


def _assign_columns(cells: DataFrame) -> DataFrame:
    """Add each cell's prose ``column`` index within its band, or 0 if the band is not prose."""
    avg_words = avg(size(split("text", " "))).over(Window.partitionBy(*COLUMN_KEY))
    is_prose = F.min("words").over(Window.partitionBy(*PAGE_KEY, "band")) >= PROSE_WORDS
    return (
        cells.withColumn("column", _strip_index(*PAGE_KEY, "band"))
        .withColumn("words", avg_words)
        .withColumn("column", when(is_prose, col("column")).otherwise(0))
    )


def _detect_tables(cells: DataFrame) -> DataFrame:
    """Add ``in_table``, the table column index (``slot``) and the column count (``slots``).

    A table is a run of multi-cell lines, including any single-cell line between two of them.
    Slots are assigned by position, so an empty cell does not shift the others.
    """
    row_window = Window.partitionBy(*COLUMN_KEY).orderBy("row")
    prev_multi_cell, next_multi_cell = (
        F.max("divided").over(row_window.rangeBetween(n, n)) for n in (-1, 1)
    )
    non_empty_count = count_if(col("text") != "").over(
        Window.partitionBy(*COLUMN_KEY, "line")
    )
    return (
        cells.withColumn(
            "row", dense_rank().over(Window.partitionBy(*COLUMN_KEY).orderBy("line"))
        )
        .withColumn("divided", non_empty_count > 1)
        .withColumn(
            "in_table",
            nvl(col("divided") | (prev_multi_cell & next_multi_cell), lit(False)),
        )
        .withColumn(
            "table",
            _run_id_by_change(
                Window.partitionBy(*COLUMN_KEY).orderBy("line", "x"), "in_table"
            ),
        )
        .withColumn("slot", _strip_index(*COLUMN_KEY, "table"))
        .withColumn(
            "slots",
            F.max("slot").over(Window.partitionBy(*COLUMN_KEY, "table")).cast("int"),
        )
    )


def _markdown_rows(cells: DataFrame) -> DataFrame:
    """Render each line of each column as Markdown."""
    column_window = Window.partitionBy(*COLUMN_KEY).orderBy("line")
    markdown_expr = r"""
        CASE WHEN size(cells) = 0 THEN ''
             WHEN NOT in_table THEN heading || array_join(cells.text, ' ') || '\n\n'
             ELSE '|' || array_join(transform(sequence(1, slots), slot ->
                      replace(array_join(filter(cells, c -> c.slot = slot).text, ' '), '|', '\\|')
                  ), '|') || '|\n'
                  || if(continues, '', repeat('|---', slots) || '|\n') || if(goes_on, '', '\n')
        END AS text
    """
    return (
        cells.groupBy(*COLUMN_KEY, "line", "heading", "in_table", "slots")
        .agg(
            expr(
                "sort_array(collect_list(if(text != '', struct(x, slot, text), NULL))) cells"
            )
        )
        .withColumn("continues", lag("in_table").over(column_window))
        .withColumn("goes_on", lead("in_table").over(column_window))
        .selectExpr(*COLUMN_KEY, "line", markdown_expr)
    )


def convert_with_layout(files: DataFrame) -> DataFrame:
    """Return ``path, text_path, ok, text, error`` per PDF, keeping headings, columns and tables."""
    spans = (
        decode_pdfs(files, page_spans, DataType.fromDDL(SPANS_SCHEMA))
        .selectExpr("path", "error", "posexplode_outer(decoded) AS (page_no, spans)")
        .repartition("path", "page_no")
        .selectExpr(*PAGE_KEY, "posexplode_outer(spans) AS (shown, span)")
        .select(*PAGE_KEY, "shown", "span.*")
    )
    ok = isnull("error")
    return (
        _markdown_rows(
            _detect_tables(
                _assign_columns(_assign_bands(_merge_spans_into_cells(spans)))
            )
        )
        .groupBy("path", "error")
        .agg(_concat_ordered_text("page_no, band, column, line", "").alias("text"))
        .select(
            "path",
            mirror_path(col("path")).alias("text_path"),
            ok.alias("ok"),
            when(ok, col("text")).alias("text"),
            "error",
        )
    )
