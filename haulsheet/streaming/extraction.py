"""Incremental document extraction, which avoids rebuilding the loads table on every run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from haulsheet.operators.extraction import loads_table
from haulsheet.operators.skew import repartition_if_small
from haulsheet.schema import LOADS_TABLE_COLUMNS, string_schema
from haulsheet.streaming.tables import read_batches, start, write_batch


def start_extraction(
    documents: DataFrame, brokers: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append each document's extracted record to ``folder/loads`` with its batch timestamp."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            loads_table(repartition_if_small(batch_df, "source_file"), brokers),
            f"{folder}/loads",
            batch_id,
        )

    return start(documents, process_batch, f"{folder}/checkpoint", interval)


def read_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the 63-column loads table maintained by ``start_extraction``."""
    return read_batches(
        spark, f"{folder}/loads", string_schema(LOADS_TABLE_COLUMNS)
    ).drop("batch")
