"""Unsupervised clustering of documents by layout.

Words that precede a colon or start a table row identify a layout; names, amounts and fine print
do not. The set of these words is a document's layout signature (the ``shape`` column). Cluster
centers are selected greedily, each far from the previous ones, and documents are assigned to the
nearest center. Distance is weighted much more than frequency, so a rare layout gets a cluster
before a variant of a common one does.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    array_union,
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    try_divide,
    zeroifnull,
)

from haulsheet.sources.workspace import materialize

MAX_LAYOUTS = 16

LABEL = r"(?<![a-z])([a-z]++)[^a-z\n:]{0,6}:"
TABLE_ROW_START = r"(?m)^\|[ *]*([a-z]+)"


def _layout_signature(text: Column) -> Column:
    """Return the sorted, distinct words that label a field or start a table row."""
    labels, row_headers = (
        regexp_extract_all(lower(text), lit(pattern))
        for pattern in (LABEL, TABLE_ROW_START)
    )
    return sort_array(array_union(labels, row_headers))


def _jaccard_distance(center: list[str]) -> Column:
    """Return the Jaccard distance between ``shape`` and a cluster center."""
    overlap = size(array_intersect("shape", split(lit(" ".join(center)), " ")))
    return zeroifnull(1 - try_divide(overlap, size("shape") + len(center) - overlap))


def _nearest_center(centers: list[list[str]]) -> Column:
    """Return ``struct(distance, leader)`` for the nearest center; ties go to the lowest index."""
    distances = (
        struct(_jaccard_distance(center).alias("distance"), lit(index).alias("leader"))
        for index, center in enumerate(centers)
    )
    return array_min(array(*distances, expr("struct(2D AS distance, 0 AS leader)")))


def _select_centers(signatures: DataFrame, max_centers: int) -> list[list[str]]:
    """Select centers by size-weighted farthest-first traversal from the most frequent signature."""
    centers = []
    while len(centers) < max_centers:
        weighted_distance = _nearest_center(centers)["distance"] ** 2 * log1p("size")
        farthest = (
            signatures.withColumn("need", weighted_distance)
            .orderBy(desc("need"), "shape")
            .first()
        )
        if farthest is None or farthest.need == 0:
            break
        centers.append(farthest.shape)
    return centers


def group_by_layout(documents: DataFrame, max_layouts: int = MAX_LAYOUTS) -> DataFrame:
    """Cluster documents by layout, skipping those without an ASCII letter.

    Returns ``source_file, layout_id, group_size, example_file``. Layout IDs are assigned by
    descending cluster size. The example is a member with the cluster's most frequent signature.
    """
    docs_with_letters = documents.filter(col("text").rlike("[A-Za-z]"))
    doc_signatures = materialize(
        docs_with_letters.select(
            "source_file", _layout_signature(col("text")).alias("shape")
        )
    )
    signatures = materialize(
        doc_signatures.groupBy("shape").agg(
            count("*").alias("size"), F.min("source_file").alias("file")
        )
    )
    center_id = _nearest_center(_select_centers(signatures, max_layouts))[
        "leader"
    ].alias("leader")
    largest_first = (
        "sort_array(collect_list(struct(group_size, example_file, leader)), false)"
    )
    clusters = (
        signatures.groupBy(center_id)
        .agg(
            F.sum("size").alias("group_size"),
            expr("min_by(file, struct(-size, file)) AS example_file"),
        )
        .selectExpr(f"posexplode({largest_first}) AS (layout_id, layout)")
        .select("layout_id", "layout.*")
    )
    # Safe to broadcast: there are at most ``max_layouts`` clusters.
    return (
        doc_signatures.select("source_file", center_id)
        .join(broadcast(clusters), "leader", "left")
        .select("source_file", "layout_id", "group_size", "example_file")
    )
