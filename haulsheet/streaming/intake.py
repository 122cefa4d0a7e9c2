"""Streaming aggregations over converted documents.

Documents may arrive weeks late and must still be counted, so there is no watermark. The state holds
one small row per key, and each task partially aggregates its rows before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lower, struct, window
from pyspark.sql.streaming import StreamingQuery

from haulsheet.operators.extraction import with_number_and_pay
from haulsheet.streaming.tables import read_upserted, upsert

LATEST_LOADS_SCHEMA = (
    "load_key string, source_file string, totalCarrierPay string, "
    "first_seen timestamp, last_seen timestamp, documents bigint"
)
INTAKE_HEALTH_SCHEMA = (
    "source string, window_start timestamp, documents bigint, "
    "empty_texts bigint, no_load_number bigint, no_pay bigint"
)


def start_latest_loads(
    documents: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest document per load. A late-arriving older document never replaces it."""
    latest_document = F.max(
        struct("modificationtime", "source_file", "totalCarrierPay")
    )
    loads = (
        with_number_and_pay(documents)
        .filter("loadConfirmationNumber != ''")
        .groupBy(lower("loadConfirmationNumber").alias("load_key"))
        .agg(
            latest_document.alias("newest"),
            F.min("modificationtime").alias("first_seen"),
            count("*").alias("documents"),
        )
        .selectExpr(
            "load_key",
            "newest.source_file",
            "newest.totalCarrierPay",
            "first_seen",
            "newest.modificationtime AS last_seen",
            "documents",
        )
    )
    return upsert(loads, folder, ["load_key"], interval)


def read_latest_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table maintained by ``start_latest_loads``."""
    return read_upserted(spark, folder, LATEST_LOADS_SCHEMA, ["load_key"])


def start_intake_health(
    documents: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain counts of documents and missing extracted values per source and UTC day."""
    daily_counts = (
        with_number_and_pay(documents)
        .groupBy(
            "source", window("modificationtime", "1 day")["start"].alias("window_start")
        )
        .agg(
            count("*").alias("documents"),
            expr("count_if(normalized = '') AS empty_texts"),
            expr("count_if(loadConfirmationNumber = '') AS no_load_number"),
            expr("count_if(totalCarrierPay = '') AS no_pay"),
        )
    )
    return upsert(daily_counts, folder, ["source", "window_start"], interval)


def read_intake_health(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table maintained by ``start_intake_health``."""
    return read_upserted(
        spark, folder, INTAKE_HEALTH_SCHEMA, ["source", "window_start"]
    )
