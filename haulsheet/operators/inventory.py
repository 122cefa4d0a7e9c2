"""Inventory and reconciliation of the PDF and text directory trees."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    make_valid_utf8,
    nullif,
    sha2,
    struct,
)

from haulsheet.functions.paths import is_hidden, mirror_path, url_encoded
from haulsheet.operators.conversion import scan_pdfs
from haulsheet.operators.skew import lookup_join
from haulsheet.sources.files import with_content
from haulsheet.sources.workspace import materialize


def with_digest(files: DataFrame) -> DataFrame:
    """Add the hex ``sha256`` digest of each file's content and drop the content."""
    return (
        with_content(files).withColumn("sha256", sha2("content", 256)).drop("content")
    )


def pdf_inventory(files: DataFrame) -> DataFrame:
    """List each PDF with its text path, a path collision flag and the original it duplicates.

    Among a source's files with identical content, the earliest is the original. Content is read
    once and only its digest is shuffled.
    """
    empty_digest = sha2(lit(b""), 256)
    pdfs = materialize(with_digest(scan_pdfs(files)))
    originals = (
        pdfs.filter(col("sha256") != empty_digest)
        .groupBy("source", "sha256")
        .agg(
            F.min(struct("modificationtime", "path")).alias("first"),
            count("*").alias("sent"),
        )
        .filter("sent > 1")
    )
    return (
        lookup_join(pdfs, originals, ["source", "sha256"])
        .withColumn("text_path", mirror_path(col("path")))
        .select(
            "path",
            "source",
            "length",
            "modificationtime",
            "text_path",
            (count("*").over(Window.partitionBy("text_path")) > 1).alias("collides"),
            nullif("first.path", "path").alias("copy_of"),
        )
    )


def is_extractable_path(path: Column) -> Column:
    """Return whether a path is a non-hidden ``.txt`` file directly under a source folder."""
    return path.rlike(r"\A[^/]*/[^/]*/[^/]*\.txt\z") & ~is_hidden(path)


def count_texts(files: DataFrame) -> int:
    """Count the rows ``text_documents`` would return, using only file names and sizes."""
    return files.filter(is_extractable_path(col("path")) & (col("length") > 0)).count()


def text_documents(files: DataFrame) -> DataFrame:
    """Read each non-hidden, non-empty ``.txt`` file directly under a source folder."""
    path = col("path")
    return (
        with_content(files.filter(is_extractable_path(path)))
        .filter("length(content) > 0")
        .select(
            url_encoded(path).alias("source_file"),
            "source",
            make_valid_utf8(col("content").cast("string")).alias("text"),
        )
    )


def reconcile_trees(pdf_files: DataFrame, text_files: DataFrame) -> DataFrame:
    """Classify each text path as current, stale, empty, not converted or orphaned.

    Only file names, sizes and modification times are read.
    """
    pdfs = scan_pdfs(pdf_files).select(
        mirror_path(col("path")).alias("text_path"),
        col("modificationtime").alias("pdf_time"),
    )
    texts = text_files.filter(col("path").endswith(".txt")).selectExpr(
        "path AS text_path", "modificationtime AS text_time", "length"
    )
    status_expr = """
        CASE WHEN pdfs = 0 THEN 'orphan'
             WHEN text_time IS NULL THEN 'not_converted'
             WHEN length = 0 THEN 'empty'
             WHEN text_time < pdf_time THEN 'stale'
             ELSE 'current' END AS status
    """
    return (
        pdfs.unionByName(texts, allowMissingColumns=True)
        .groupBy("text_path")
        .agg(
            count("pdf_time").alias("pdfs"),
            *(F.max(name).alias(name) for name in ("pdf_time", "text_time", "length")),
        )
        .selectExpr("text_path", "pdfs", "pdf_time", "text_time", status_expr)
    )


def row_counts(**stages: DataFrame) -> DataFrame:
    """Count rows per source at each named pipeline stage to show where documents stall."""
    tagged_dfs = (
        df.select("source", lit(stage).alias("stage")) for stage, df in stages.items()
    )
    counts = (count_if(col("stage") == stage).alias(stage) for stage in stages)
    return reduce(DataFrame.union, tagged_dfs).groupBy("source").agg(*counts)
