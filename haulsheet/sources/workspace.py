"""Storage locations for job checkpoints, intermediate tables and outputs."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from haulsheet.sources.tables import hadoop_path, write_new

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OUTPUT_SETTING = "spark.haulsheet.output.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback checkpoint folder for local sessions, kept until the process exits."""
    return tempfile.TemporaryDirectory(prefix="haulsheet-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    A cluster must name that folder. Only a local session may leave the setting out.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlparse(configured_dir).path.strip("./") + "/" not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(_local_temp_folder().name)
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """Return a unique path in the shared folder for a single job run."""
    return f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def output_folder(spark: SparkSession, name: str) -> str:
    """Return the persistent output path for ``name`` under ``spark.haulsheet.output.dir``.

    If that is unset, the run is treated as a trial and gets a unique path in the shared folder.
    """
    root = spark.conf.get(OUTPUT_SETTING, None)
    return f"{root.rstrip('/')}/{name}" if root else run_folder(spark, name)


@contextmanager
def with_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a session setting. No-op if the value is ``None`` or unchanged."""
    previous = spark.conf.get(key, None)
    if value is None or str(value) == previous:
        yield
        return
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.unset(key) if previous is None else spark.conf.set(key, previous)


def _observe_metrics(
    rows: DataFrame, aggregates: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        observation,
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows to the shared folder, so they survive executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also return aggregate metrics observed in the same pass."""
    rows, observation = _observe_metrics(rows, aggregates)
    return materialize(rows), observation.get


def _materialize_to(rows: DataFrame, folder: str) -> DataFrame:
    with with_setting(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        return write_new(rows, folder)


def store(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but write Parquet for compression, pruning and accurate size statistics.

    Iterative jobs need this: a checkpoint inherits its plan's size estimate, which each round of
    joins raises to a power. Shuffle file cleanup is enabled for the write.
    """
    return _materialize_to(rows, run_folder(rows.sparkSession, "table"))


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``store``, but as a context manager that deletes the table's folder on exit."""
    folder = run_folder(rows.sparkSession, "table")
    materialized_df = _materialize_to(rows, folder)
    try:
        yield materialized_df
    finally:
        fs, path = hadoop_path(rows.sparkSession, folder)
        fs.delete(path, True)


def store_with(rows: DataFrame, /, **aggregates: Column) -> tuple[DataFrame, dict]:
    """Like ``store``, but also return aggregate metrics observed in the same pass."""
    rows, observation = _observe_metrics(rows, aggregates)
    return store(rows), observation.get
