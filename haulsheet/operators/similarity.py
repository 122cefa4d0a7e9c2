"""Similarity join that finds all name pairs within edit distance two without a cross join.

Each name is split into five segments. Two edits affect at most two of them, so the other three
appear unchanged in the edited name: leading segments as its prefix, trailing segments as its
suffix, and middle segments shifted by the first edit's length change. Each combination defines a
bucket, and only names that share a bucket are compared. This is the partition filter of Li et al.,
"Pass-Join" (2011), with more segments for smaller buckets. Oversized buckets are split again in the
same way, on the two segments in which their names may differ.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from haulsheet.operators.skew import lookup_join
from haulsheet.sources.workspace import materialize, materialize_with

MAX_EDITS = 2
SEGMENTS = 5
SMALL_BUCKET = 256


def _edit_masks_sql() -> str:
    """Build SQL for each ``(first, second, shift)``: two edited segments and the shift between."""
    masks = ", ".join(
        f"struct({first}, {second}, {shift})"
        for first, second in combinations(range(SEGMENTS), 2)
        for shift in (range(-1, MAX_EDITS + 1) if second > first + 1 else [0])
    )
    return f"inline(array({masks})) AS (first, second, shift)"


def _split_buckets(entries: DataFrame) -> DataFrame:
    """Bucket each entry by the three unedited segments of its ``rest``, once per edit mask.

    An entry matches names that are ``extra`` characters shorter. It remains an ``anchor`` while it
    is bucketed by its own unshifted segments, and each candidate pair needs one anchor.
    """

    def offset_sql(segment: str) -> str:
        return f"int(({segment}) * (length(rest) - extra) div {SEGMENTS})"

    def substr_sql(start: str, end: str) -> str:
        return f"substr(rest, {start} + 1, {end} - {start})"

    return (
        entries.selectExpr("*", _edit_masks_sql())
        .filter(f"abs(shift) + abs(extra - shift) <= {MAX_EDITS}")
        .selectExpr(
            "*",
            f"{offset_sql('first')} AS a",
            f"{offset_sql('first + 1')} + shift AS b",
            f"{offset_sql('second')} + shift AS c",
            f"{offset_sql('second + 1')} + extra AS d",
        )
        .selectExpr(
            "scope",
            "name",
            "extra",
            "anchor AND shift = 0 AS anchor",
            f"""xxhash64(bucket, first, second, left(rest, a), {substr_sql("b", "c")},
                         substr(rest, d + 1)) AS bucket""",
            f"concat({substr_sql('a', 'b')}, {substr_sql('c', 'd')}) AS rest",
        )
    )


def similar_names(
    names: DataFrame, min_length: int, bucket_limit: int = SMALL_BUCKET
) -> DataFrame:
    """Return ``scope, name, other`` for names in the same scope that are at most two edits apart.

    ``names`` must hold distinct ``scope, name`` rows. Names shorter than ``min_length`` are
    ignored. The result may contain duplicate pairs. ``bucket_limit`` affects only performance.
    """
    entries = (
        names.selectExpr("scope", "name", f"explode(sequence(0, {MAX_EDITS})) AS extra")
        .filter(f"length(name) - extra >= {min_length}")
        .selectExpr(
            "*",
            "extra = 0 anchor",
            "xxhash64(scope, length(name) - extra) bucket",
            "name rest",
        )
    )
    candidate_pairs = []
    while entries is not None:
        bucketed = _split_buckets(entries)
        anchors = bucketed.filter("anchor")
        # Stop at two remaining characters: anchors all match and alphabet size bounds their count.
        oversized, metrics = materialize_with(
            anchors.filter(f"length(rest) > {MAX_EDITS}")
            .groupBy("bucket")
            .count()
            .filter(f"count > {bucket_limit}"),
            buckets=count("*"),
        )
        entries = None
        if metrics["buckets"]:
            entries = materialize(
                lookup_join(bucketed, oversized, ["bucket"], "left_semi")
            )
            anchors = lookup_join(anchors, oversized, ["bucket"], "left_anti")
        anchor_names = anchors.selectExpr("scope", "bucket", "name AS other")
        candidate_pairs.append(
            lookup_join(bucketed, anchor_names, ["scope", "bucket"], "inner")
        )
    return (
        reduce(DataFrame.union, candidate_pairs)
        .filter(
            f"(extra > 0 OR name > other) AND levenshtein(name, other, {MAX_EDITS}) >= 0"
        )
        .select("scope", "name", "other")
    )
