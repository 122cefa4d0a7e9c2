"""Streaming validation of loads against ground truth records, which may arrive in any order.

A stream-stream join would retain every load and pair it with every truth record of the same load
number. Instead, the state store keeps only the target of each load number. A truth record also
updates that key's state, so a batch containing either side emits the current target, and loads are
never read twice. Truth records for those keys are read from a log sorted by load number hash, and
matched in a regular batch join where Spark can split skewed keys.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by, xxhash64
from pyspark.sql.streaming import StreamingQuery

from haulsheet.operators.skew import lookup_join
from haulsheet.operators.validation import (
    actual_records,
    expected_records,
    validate_pairs,
)
from haulsheet.streaming.tables import (
    log_batch,
    read_batches,
    read_log,
    read_upserted,
    start,
    write_batch,
)

# Above this many load numbers, a batch would hit most Parquet pages, so the whole log is scanned.
SELECTIVE_KEYS = 1000

VALIDATION_RESULT_SCHEMA = (
    "truth_id bigint, target_file string, status string, failed_fields int"
)
_TRUTH_SCHEMA = (
    "bucket bigint, truth_id bigint, load_key string, expected array<string>"
)
_TARGET_SCHEMA = "load_key string, target_file string, actual array<string>"


def _build_change_stream(loads: DataFrame, truth: DataFrame) -> DataFrame:
    """Build a stream of new truth records and each affected key's target (null ``truth_id``)."""
    actual_df = (
        actual_records(loads)
        .dropna(subset="load_key")
        .selectExpr(
            "load_key", "bigint(NULL) AS truth_id", "target_file", "actual AS record"
        )
    )
    expected_df = expected_records(truth).selectExpr(
        "load_key", "stack(2, truth_id, '', expected, NULL, NULL, NULL)"
    )
    return (
        actual_df.union(expected_df)
        .groupBy("load_key", "truth_id")
        .agg(
            F.min("target_file").alias("target_file"),
            min_by("record", "target_file").alias("record"),
        )
    )


def read_candidate_truth(
    spark: SparkSession, folder: str, batch_id: int, targets: DataFrame
) -> DataFrame:
    """Read truth records from earlier batches, pruned by key hash when there are few targets."""
    prior_truth = read_log(spark, f"{folder}/truth", _TRUTH_SCHEMA).filter(
        f"batch < {batch_id}"
    )
    buckets = targets.select(xxhash64("load_key")).take(SELECTIVE_KEYS + 1)
    if len(buckets) > SELECTIVE_KEYS:
        return prior_truth
    return prior_truth.filter(
        f"bucket IN ({', '.join(str(b) for (b,) in buckets) or 'NULL'})"
    )


def start_validation(
    loads: DataFrame, truth: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a validation result per truth record, updated when its target arrives or changes."""
    spark = loads.sparkSession

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        truth_updates = changes.filter("truth_id IS NOT NULL").selectExpr(
            "xxhash64(load_key) AS bucket", "truth_id", "load_key", "record AS expected"
        )
        target_updates = changes.filter(
            "truth_id IS NULL AND target_file IS NOT NULL"
        ).drop("truth_id")
        changes.persist()
        try:
            log_batch(
                truth_updates, f"{folder}/truth", batch_id, ["bucket", "truth_id"]
            )
            write_batch(
                target_updates.withColumnRenamed("record", "actual"),
                f"{folder}/targets",
                batch_id,
            )
        finally:
            changes.unpersist()
        targets = read_batches(spark, f"{folder}/targets", _TARGET_SCHEMA, batch_id)
        new_truth = read_batches(spark, f"{folder}/truth", _TRUTH_SCHEMA, batch_id)
        candidate_truth = new_truth.unionByName(
            read_candidate_truth(spark, folder, batch_id, targets)
        )
        pairs = lookup_join(candidate_truth, targets.drop("batch"), ["load_key"])
        pairs_to_validate = pairs.filter(f"batch = {batch_id} OR actual IS NOT NULL")
        log_batch(
            validate_pairs(pairs_to_validate), f"{folder}/rows", batch_id, ["truth_id"]
        )

    return start(
        _build_change_stream(loads, truth),
        process_batch,
        f"{folder}/checkpoint",
        interval,
    )


def read_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the validation results maintained by ``start_validation``."""
    return read_upserted(spark, folder, VALIDATION_RESULT_SCHEMA, ["truth_id"])
