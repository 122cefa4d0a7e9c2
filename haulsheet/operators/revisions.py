"""Conflict detection and revision history for files that share a load number.

A placeholder such as ``TBD`` is treated as a regular load number and can be a hot key, so these
operators never process all files for one load number in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    lag,
    lit,
    lower,
    max_by,
    nvl,
    sort_array,
    struct,
    when,
    xxhash64,
)

from haulsheet.functions import fields
from haulsheet.functions.expressions import array_of, name_at, pushdown_barrier
from haulsheet.functions.records import differing_fields, load_key
from haulsheet.functions.text import folded, is_filled
from haulsheet.operators.extraction import with_load_fields, with_normalized
from haulsheet.operators.loads import latest_per_load
from haulsheet.operators.skew import (
    first_per_key,
    lookup_join,
    running_totals,
    bloom_prefilter,
)
from haulsheet.operators.validation import filter_by_load_key
from haulsheet.schema import LOAD_FIELDS
from haulsheet.sources.workspace import materialize

HISTORY_ORDER = ("processed_at", "source_file")
MAX_CHUNK_BOUNDARIES = 4096


def _records_with_load_number(loads: DataFrame) -> DataFrame:
    return loads.filter(is_filled("loadconfirmationnumber")).select(
        load_key(), *HISTORY_ORDER, array_of(LOAD_FIELDS).alias("record")
    )


def duplicate_conflicts(loads: DataFrame) -> DataFrame:
    """Report conflicting fields among files that share a load number, relative to the first file."""
    records = _records_with_load_number(loads)
    duplicate_keys = (
        records.select("load_key", "source_file")
        .distinct()
        .groupBy("load_key")
        .agg(count("*").alias("files"), F.min("source_file").alias("first_file"))
        .filter("files > 1")
    )
    variants = (
        lookup_join(records, duplicate_keys, ["load_key"], "inner")
        .distinct()
        .selectExpr(
            "load_key", "files", "source_file = first_file AS is_first", "record"
        )
        .selectExpr("load_key", "files", "is_first", "posexplode(record) AS (n, raw)")
        .groupBy("load_key", "files", "n", folded("raw").alias("value"))
        .agg(count("*").alias("holders"), F.max("is_first").alias("is_first"))
    )
    return (
        variants.filter("holders < files")
        .groupBy("load_key", name_at(LOAD_FIELDS, col("n")).alias("field"), "files")
        .agg(
            count("*").alias("variants"),
            max_by("value", "is_first").alias("first_value"),
            max_by("holders", "is_first").alias("agreeing"),
        )
    )


def _assign_chunks(records: DataFrame, num_boundaries: int) -> DataFrame:
    """Deduplicate records and add a ``chunk`` number that increases along each load's history.

    ``num_boundaries`` records are sampled by hash from the whole table, so each load number is
    split in proportion to its size, even if all its files share a timestamp. Each boundary record
    is repeated at the start of the next chunk, flagged ``overlap``, for the lag comparison.
    """
    sort_key = struct(*HISTORY_ORDER)
    boundaries = (
        records.select("load_key", *HISTORY_ORDER)
        .orderBy(xxhash64("source_file"), "source_file")
        .limit(num_boundaries)
        .groupBy("load_key")
        .agg(collect_set(sort_key).alias("points"))
    )
    base_chunk = nvl(
        array_size(F.filter("points", lambda point: point < sort_key)), lit(0)
    )
    offsets = when(array_contains("points", sort_key), lit([0, 1])).otherwise(lit([0]))
    return (
        records.distinct()
        .join(broadcast(boundaries), "load_key", "left")
        .select(
            *records.columns,
            base_chunk.alias("passed"),
            explode(offsets).alias("overlap"),
        )
        .withColumn("chunk", expr("passed + overlap"))
    )


def revision_history(loads: DataFrame, num_boundaries: int | None = None) -> DataFrame:
    """Return one row per load version (SCD Type 2), with its validity period and changed fields.

    A file starts a new version if it differs from the previous file. ``num_boundaries`` affects
    only how the work is partitioned, not the result.
    """
    num_boundaries = num_boundaries or min(
        MAX_CHUNK_BOUNDARIES, 16 * loads.sparkSession.sparkContext.defaultParallelism
    )
    chunk_window = Window.partitionBy("load_key", "chunk").orderBy(*HISTORY_ORDER)
    changed = sort_array(differing_fields(col("previous"), col("record"), LOAD_FIELDS))
    diffs = (
        _assign_chunks(_records_with_load_number(loads), num_boundaries)
        .withColumn("previous", lag("record").over(chunk_window))
        .filter("overlap = 0")
        .select("load_key", "chunk", *HISTORY_ORDER, changed.alias("changed"))
        .withColumn("opens", expr("int(changed IS NULL OR size(changed) > 0)"))
    )
    versioned = running_totals(
        diffs, ["load_key"], col("chunk"), HISTORY_ORDER, {"own": "opens"}
    )
    # A file that starts a version also closes the previous one, so it is grouped with both.
    start_sql = "if(opens = 1 AND version = own, struct(source_file, processed_at, changed), NULL)"
    return (
        versioned.withColumn(
            "version", expr("explode(sequence(greatest(own - opens, 1), own))")
        )
        .groupBy("load_key", "version")
        .agg(
            expr(f"any_value({start_sql}, true) AS opening"),
            expr("max(if(version < own, processed_at, NULL)) AS valid_to"),
            expr("count_if(version = own) AS files"),
        )
        .selectExpr(
            "load_key",
            "int(version) AS version",
            "opening.source_file",
            "opening.processed_at AS valid_from",
            "valid_to",
            "coalesce(opening.changed, array()) AS changed_fields",
            "files",
        )
    )


def incoming_changes(
    loads: DataFrame, documents: DataFrame, brokers: DataFrame
) -> DataFrame:
    """Return the fields that the latest document for each stored load would fill, clear or change.

    The first pass extracts only the load number to find the latest document per load. Only those
    documents are read again and fully extracted, so no document text is shuffled.
    """
    stored = _records_with_load_number(loads)
    key_col = pushdown_barrier(
        lower(fields.extract_load_number(col("normalized")))
    ).alias("load_key")
    incoming = with_normalized(documents).select(
        "source_file", "modificationtime", key_col
    )
    matched = filter_by_load_key(incoming.filter("load_key != ''"), stored)
    latest_first = [desc("modificationtime"), desc("source_file")]
    latest_files = materialize(first_per_key(matched, ["load_key"], latest_first))
    candidates = with_normalized(
        bloom_prefilter(documents, latest_files, ["source_file"])
    )
    new_records = materialize(
        with_load_fields(candidates, brokers)
        .select("source_file", array_of(LOAD_FIELDS).alias("new"))
        .join(latest_files, "source_file")
        .selectExpr("load_key", "source_file AS new_file", "new")
    )
    old_records = latest_per_load(filter_by_load_key(stored, new_records)).selectExpr(
        "load_key", "source_file AS old_file", "record AS old"
    )
    change = """
        CASE WHEN old_value IS NULL THEN 'filled'
             WHEN new_value IS NULL THEN 'cleared'
             ELSE 'changed' END AS change
    """
    return (
        old_records.join(new_records, "load_key")
        .selectExpr(
            "load_key", "old_file", "new_file", "posexplode(arrays_zip(old, new))"
        )
        .withColumns(
            {
                "field": name_at(LOAD_FIELDS, col("pos")),
                "old_value": folded("col.old"),
                "new_value": folded("col.new"),
            }
        )
        .filter("NOT old_value <=> new_value")
        .selectExpr(
            "load_key",
            "field",
            change,
            "old_value",
            "new_value",
            "old_file",
            "new_file",
        )
    )
