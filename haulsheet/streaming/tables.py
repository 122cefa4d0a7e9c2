"""Streaming sources and sinks backed by plain Parquet.

A sink table is a folder with one partition per micro-batch. Only committed partitions are read, and
writes are idempotent, so a batch replayed after a restart is not duplicated. Each batch holds only
its changed rows and readers take the latest row per key, so upsert cost depends only on batch size.
Consecutive batches are compacted into segments, and those into larger segments, so a reader opens
only a few folders regardless of how long the stream has run.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.streaming import StreamingQuery

from haulsheet.operators.skew import first_per_key
from haulsheet.sources.tables import SUCCESS_MARKER_OPTIONS, committed_folders

BYTES_PER_BATCH = 64 << 30

# Compaction merges MERGE_FACTOR batches or segments into one, at each of MERGE_LEVELS levels.
MERGE_FACTOR = 16
MERGE_LEVELS = 4


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a folder, processing any backlog in batches of bounded size."""
    file_limit = ("maxFilesPerTrigger", files_per_batch)
    reader = spark.readStream.schema(schema).option(
        *(file_limit if files_per_batch else ("maxBytesPerTrigger", bytes_per_batch))
    )
    # The file source requires a folder or a glob. Using a glob also supports single-file paths.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def start(
    changes: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``on_batch`` for each batch of changed rows, every ``interval`` or until caught up."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        changes.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(on_batch)
        .trigger(**trigger)
        .start()
    )


def _list_completed_attempts(spark: SparkSession, partitions: str) -> list[str]:
    return committed_folders(spark, f"{partitions}/attempt=*")


def _write_attempt(rows: DataFrame, partition: str) -> None:
    rows.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
        f"{partition}/attempt={uuid.uuid4()}"
    )


def write_batch(rows: DataFrame, table: str, batch: int) -> None:
    """Write a batch idempotently. A committed batch is still evaluated to update streaming state."""
    partition = f"{table}/batch={batch}"
    if _list_completed_attempts(rows.sparkSession, partition):
        rows.write.format("noop").mode("append").save()
    else:
        _write_attempt(rows, partition)


def read_batches(
    spark: SparkSession, table: str, schema: str, batch: int | str = "*"
) -> DataFrame:
    """Read the matching committed batches with their ``batch`` column. Empty if there are none."""
    folders = _list_completed_attempts(spark, f"{table}/batch={batch}")
    if not folders:
        return spark.createDataFrame([], f"{schema}, batch bigint").limit(0)
    reader = spark.read.schema(f"{schema}, batch bigint, attempt string").option(
        "basePath", table
    )
    return reader.parquet(*folders).drop("attempt")


def _merge_group_glob(first: int) -> str:
    return f"{{{','.join(map(str, range(first, first + MERGE_FACTOR)))}}}"


def read_log(spark: SparkSession, table: str, schema: str, first: int = 0) -> DataFrame:
    """Read ``log_batch`` output from batch ``first`` onward, using the largest compacted segments."""
    segments = []
    for level in range(MERGE_LEVELS, 0, -1):
        segment_size = MERGE_FACTOR**level
        while first % segment_size == 0 and (
            paths := _list_completed_attempts(
                spark,
                f"{table}/_merged/{segment_size}/{_merge_group_glob(first // segment_size)}",
            )
        ):
            segments += paths
            first += segment_size * len(paths)
    recent_df = read_batches(spark, table, schema, _merge_group_glob(first))
    return (
        recent_df.unionByName(spark.read.schema(recent_df.schema).parquet(*segments))
        if segments
        else recent_df
    )


def log_batch(rows: DataFrame, table: str, batch: int, keys: Sequence[str]) -> None:
    """Write a batch and compact any segments it completes, keeping the latest row per key.

    Compacted segments are sorted by ``keys``, so a filter on the first key skips most Parquet pages.
    """
    spark = rows.sparkSession
    schema = rows.schema.toNullable().toDDL()
    write_batch(rows, table, batch)
    for level in range(1, MERGE_LEVELS + 1):
        segment_size = MERGE_FACTOR**level
        segment_path = f"{table}/_merged/{segment_size}/{batch // segment_size}"
        if (batch + 1) % segment_size == 0 and not _list_completed_attempts(
            spark, segment_path
        ):
            log_df = read_log(
                spark, table, schema, batch + 1 - segment_size
            ).repartitionByRange(*keys)
            _write_attempt(first_per_key(log_df, keys, [desc("batch")]), segment_path)


def upsert(
    changes: DataFrame, folder: str, keys: Sequence[str], interval: str | None = None
) -> StreamingQuery:
    """Upsert changes into ``folder/rows``. The checkpoint is colocated so the two stay in sync."""
    return start(
        changes,
        lambda rows, batch: log_batch(rows, f"{folder}/rows", batch, keys),
        f"{folder}/checkpoint",
        interval,
    )


def read_upserted(
    spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
) -> DataFrame:
    """Read the latest row per key from a table maintained by ``upsert``."""
    log_df = read_log(spark, f"{folder}/rows", schema)
    return first_per_key(log_df, keys, [desc("batch")]).drop("batch")
