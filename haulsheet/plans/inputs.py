"""Input readers shared by several plans."""

from pyspark.sql import DataFrame, SparkSession

from haulsheet.operators.loads import current_loads
from haulsheet.operators.skew import repartition_if_small
from haulsheet.sources.tables import dataset_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the converted documents, repartitioning small inputs to use all cores."""
    return repartition_if_small(
        dataset_table(spark, data_dir, "load_texts"), "source_file"
    )


def pdf_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the PDF file table, repartitioning small inputs to use all cores."""
    return repartition_if_small(dataset_table(spark, data_dir, "pdf_files"), "path")


def brokers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table that maps each source to its broker name."""
    return dataset_table(spark, data_dir, "brokers")


def rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the per-source extraction rules, which define the label preceding each field."""
    return dataset_table(spark, data_dir, "field_rules")


def stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the all-string loads table, repartitioning small inputs to use all cores."""
    return repartition_if_small(
        dataset_table(spark, data_dir, "stored_loads"), "source_file"
    )


def truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually entered ground truth, repartitioning small inputs to use all cores."""
    return repartition_if_small(
        dataset_table(spark, data_dir, "keyed_loads"), "truth_id"
    )


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each load, with typed columns."""
    return current_loads(stored(spark, data_dir))
