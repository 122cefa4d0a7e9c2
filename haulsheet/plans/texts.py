"""Plans that extract fields from converted documents."""

import re
import zlib

from pyspark.sql import DataFrame, SparkSession

from haulsheet.jobs import extract
from haulsheet.operators import extraction, templates
from haulsheet.plans.inputs import brokers, documents, rules, truth
from haulsheet.sources.tables import dataset_table, read_table, write_table
from haulsheet.sources.workspace import output_folder

CARGO_FIELDS = ("equipment", "commodity", "weight_lbs")
_CARGO_LINE = re.compile(
    r"\b(Equipment|Commodity|Weight)[*:|]+[^\S\r\n]*([^\s|*][^\r\n|*]*)"
)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize text for extraction: strip emphasis, standardize labels and join wrapped lines."""
    normalized = extraction.with_normalized(documents(spark, data_dir))
    return normalized.select("source_file", "normalized")


def normalization_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after each of the five normalization steps."""
    return extraction.normalization_trace(documents(spark, data_dir))


def invoice_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the section of each document that contains the broker fields."""
    return extraction.invoice_sections(documents(spark, data_dir))


def broker_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the broker's name, phone, fax and email addresses for each confirmation."""
    return extraction.broker_contacts(
        documents(spark, data_dir), brokers(spark, data_dir)
    )


def broker_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the broker's postal address from each confirmation."""
    return extraction.broker_addresses(documents(spark, data_dir))


def load_number_and_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the load number and total carrier pay from each confirmation."""
    return extraction.with_number_and_pay(documents(spark, data_dir)).select(
        "source_file", "loadConfirmationNumber", "totalCarrierPay"
    )


def carrier_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the nine carrier fields from each confirmation as an all-or-nothing match."""
    return extraction.carrier_details(documents(spark, data_dir))


def split_bundled_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per confirmation, splitting files that contain several."""
    return extraction.split_bundles(documents(spark, data_dir))


def stop_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text block for each pickup and delivery."""
    return extraction.stop_blocks(documents(spark, data_dir))


def stop_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each stop's customer, city, state and ZIP code."""
    return extraction.stop_places(stop_blocks(spark, data_dir))


def stop_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each stop's street address."""
    return extraction.stop_addresses(stop_blocks(spark, data_dir))


def stop_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each stop's appointment window in the loads table's format."""
    return extraction.stop_windows(stop_blocks(spark, data_dir))


def recover_stop_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stop's appointment into timestamps, handling AM/PM and overnight windows."""
    return extraction.recovered_windows(stop_blocks(spark, data_dir))


def dropped_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report confirmations with more stops than the loads table holds, and the stops dropped."""
    return extraction.dropped_stops(documents(spark, data_dir))


def extract_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 63-column loads table from all documents, and return it."""
    table = output_folder(spark, "loads")
    extract.extract_to_table(
        documents(spark, data_dir), brokers(spark, data_dir), table
    )
    return read_table(spark, table)


def extract_all_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the loads table from all document layouts and report extractor provenance."""
    inputs = (read(spark, data_dir) for read in (documents, brokers, rules, truth))
    tables = output_folder(spark, "all_loads"), output_folder(spark, "shared_templates")
    return extract.extract_all_layouts(*inputs, *tables)


def replace_loads_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stored loads to the catalog, overwrite with a new extraction and compare the two."""
    location = output_folder(spark, "live_loads")
    table = f"live_loads_{zlib.crc32(location.encode()):08x}"
    write_table(
        dataset_table(spark, data_dir, "stored_loads"), table, location=location
    )
    inputs = (read(spark, data_dir) for read in (documents, brokers, rules))
    return extract.replace_loads_table(*inputs, table, location=location)


def publish_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid loads, quarantine the remaining documents and report how they were routed."""
    tables = output_folder(spark, "published_loads"), output_folder(spark, "quarantine")
    inputs = documents(spark, data_dir), brokers(spark, data_dir)
    return extract.publish_with_quarantine(*inputs, *tables)


def extract_by_source_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract fields using the labels defined in each source's template."""
    return templates.extract_by_rules(
        documents(spark, data_dir), rules(spark, data_dir)
    )


def label_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bold labels in each source's documents and whether its template covers them."""
    return templates.label_census(documents(spark, data_dir), rules(spark, data_dir))


def _read_cargo(text: str) -> dict[str, str]:
    """Parse equipment, commodity and weight. Serves as an example of a user-defined extractor."""
    fields = {
        label.lower(): value.strip()
        for label, value in reversed(_CARGO_LINE.findall(text))
    }
    if weight_match := re.match(r"([0-9,]+)\s*lbs", fields.get("weight", "")):
        fields["weight_lbs"] = weight_match[1].replace(",", "")
    return fields


def extract_with_custom_extractor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract equipment, commodity and weight from each document with a plain Python function."""
    return templates.extract_fields(
        documents(spark, data_dir), _read_cargo, CARGO_FIELDS
    )
