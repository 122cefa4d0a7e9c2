"""Plans for freight analytics on the current loads."""

from pyspark.sql import DataFrame, SparkSession

from haulsheet.operators import loads, market, network, profiling, scheduling
from haulsheet.plans.inputs import current, stored
from haulsheet.sources.tables import dataset_table, next_version, write_new
from haulsheet.sources.workspace import output_folder


def current_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a typed table with the latest record for each load."""
    folder = next_version(spark, output_folder(spark, "current_loads"))
    return write_new(current(spark, data_dir), folder)


def load_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per stop of each current load, in route order."""
    return loads.load_stops(stored(spark, data_dir))


def rate_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each load's route distance and rate per mile."""
    zip_places = dataset_table(spark, data_dir, "zip_places")
    return loads.rate_per_mile(stored(spark, data_dir), zip_places)


def pay_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate carrier pay by source, month and carrier, with subtotals."""
    return market.pay_rollup(current(spark, data_dir))


def lane_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lane's monthly market rate and its change over time."""
    return market.lane_rates(current(spark, data_dir))


def top_carriers_per_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three carriers by volume on each lane."""
    return market.top_carriers(current(spark, data_dir))


def lane_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each load's pay with its lane's trailing 30 days to flag parse or pricing errors."""
    return market.lane_price_check(current(spark, data_dir))


def double_brokered_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments booked through multiple brokers and the pay difference between bookings."""
    return market.find_double_brokered(current(spark, data_dir))


def approx_pay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pay quantiles per source and overall."""
    return profiling.pay_quantiles(current(spark, data_dir))


def approx_active_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active carriers per source and day over a rolling four-week window."""
    return profiling.active_carriers(current(spark, data_dir))


def dock_peak_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent appointments at each facility."""
    return scheduling.dock_peak_overlap(load_stops(spark, data_dir))


def backhaul_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest-paying backhaul for each load."""
    return scheduling.backhaul_matches(current(spark, data_dir))


def carrier_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group MC numbers that share a phone or fax number and likely belong to one company."""
    return network.carrier_identity_groups(stored(spark, data_dir))


def resolve_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve spelling variants of each shipper or receiver to a single facility."""
    return network.resolve_facilities(stored(spark, data_dir))


def freight_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ZIP codes as freight destinations to help decide where to base trucks."""
    return network.freight_hub_rank(current(spark, data_dir))
