"""Plans that validate the loads table against ground truth, reference data and quality rules."""

from pyspark.sql import DataFrame, SparkSession

from haulsheet.jobs.validate import correct, validate
from haulsheet.operators import matching, profiling, quality, revisions, validation
from haulsheet.plans.inputs import brokers, documents, stored, truth
from haulsheet.sources.tables import dataset_table, next_version, write_new
from haulsheet.sources.workspace import output_folder


def _validation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.pair_with_targets(truth(spark, data_dir), stored(spark, data_dir))


def normalize_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the loads table for validation: trim, lowercase and convert blanks to null."""
    return validation.normalize_strings(stored(spark, data_dir))


def validate_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every field of each ground truth record with the loads table."""
    return validate(truth(spark, data_dir), stored(spark, data_dir)).report


def validation_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields that fail validation and need correction."""
    report = validation.validation_report(_validation_pairs(spark, data_dir))
    return validation.filter_failures(report)


def validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row validation summary with the loads table's pass/fail status."""
    return validation.validation_gate(_validation_pairs(spark, data_dir))


def field_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute extraction precision and recall per source and field."""
    return validation.field_accuracy(_validation_pairs(spark, data_dir))


def mismatch_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each validation mismatch by its likely cause."""
    return validation.mismatch_causes(_validation_pairs(spark, data_dir))


def match_missing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the likely stored match for each ground truth record with an unmatched load number."""
    return matching.match_missing_records(
        truth(spark, data_dir), stored(spark, data_dir)
    )


def load_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed and invalid values in the loads table."""
    return quality.rule_violations(stored(spark, data_dir))


def verify_stop_zipcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stop's city and state match its ZIP code."""
    zip_places = dataset_table(spark, data_dir, "zip_places")
    return quality.verify_stop_zipcodes(stored(spark, data_dir), zip_places)


def verify_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each record's carrier is in the registry with the same name and phone."""
    carrier_registry = dataset_table(spark, data_dir, "carriers")
    return quality.verify_carriers(stored(spark, data_dir), carrier_registry)


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of unreviewed records per source for manual labeling."""
    return quality.review_sample(stored(spark, data_dir), truth(spark, data_dir))


def field_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's fill rate to detect layouts that extraction cannot parse."""
    return profiling.fill_rates(stored(spark, data_dir))


def fill_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag fields whose fill rate drops suddenly, e.g. when a broker changes its form."""
    return profiling.fill_rate_drift(stored(spark, data_dir))


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each field."""
    return profiling.field_cardinality(stored(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each field's frequent values, such as large carriers, busy docks and placeholders."""
    return profiling.frequent_values(stored(spark, data_dir))


def duplicate_load_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields with conflicting values across files that share a load number."""
    return revisions.duplicate_conflicts(stored(spark, data_dir))


def incoming_load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes that pending documents would make to stored loads."""
    return revisions.incoming_changes(
        stored(spark, data_dir), documents(spark, data_dir), brokers(spark, data_dir)
    )


def load_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the revision history of each load, with one row per actual change."""
    history = revisions.revision_history(stored(spark, data_dir))
    return write_new(history, next_version(spark, output_folder(spark, "load_history")))


def apply_keyed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the loads with ground truth replacing extracted values, and return the changes."""
    tables = output_folder(spark, "corrected_loads"), output_folder(
        spark, "corrections"
    )
    return correct(stored(spark, data_dir), truth(spark, data_dir), *tables)
