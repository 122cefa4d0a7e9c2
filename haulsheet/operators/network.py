"""Entity resolution and freight network analysis on the loads table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, count, expr, inline, when

from haulsheet.functions.records import populated_slots
from haulsheet.functions.text import alphanumerics, trim_to_null, digits, trimmed
from haulsheet.operators.graphs import connected_components, page_rank
from haulsheet.operators.similarity import similar_names
from haulsheet.operators.skew import lookup_join
from haulsheet.sources.workspace import materialize

# Ten digits that are not all the same, which rules out placeholders such as 000-000-0000.
VALID_PHONE_PATTERN = r"\A(?!(.)\1{9})[0-9]{10}\z"

# Shorter names can fall within edit distance 2 by chance, causing false matches.
MIN_LINKED_NAME_LENGTH = 8


def _with_roots(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the component ``root`` of each ``node``. An isolated node is its own root."""
    joined = nodes.join(connected_components(edges), "node", "left")
    return joined.withColumn("root", coalesce("root", "node"))


def carrier_identity_groups(loads: DataFrame) -> DataFrame:
    """Group carrier MC numbers that are transitively linked by shared phone or fax numbers.

    Each carrier is linked only to the smallest MC number sharing a contact number, which avoids
    generating all pairs.
    """
    phone_number = digits("raw")
    carrier_phones = materialize(
        loads.selectExpr(
            "carrier_mc", "explode(array(carrier_phone, carrier_fax)) AS raw"
        )
        .distinct()
        .select(
            trim_to_null("carrier_mc").alias("node"),
            when(phone_number.rlike(VALID_PHONE_PATTERN), phone_number).alias("number"),
        )
        .dropna(subset="node")
    )
    min_carriers = (
        carrier_phones.dropna().groupBy("number").agg(F.min("node").alias("owner"))
    )
    edges = (
        lookup_join(carrier_phones, min_carriers, ["number"], "inner")
        .filter("node != owner")
        .select("node", "owner")
    )
    members = _with_roots(carrier_phones.select("node").distinct(), edges)
    return lookup_join(
        members, members.groupBy("root").count(), ["root"], "inner"
    ).selectExpr("node AS carrier_mc", "root AS group_mc", "count AS group_size")


def resolve_facilities(loads: DataFrame) -> DataFrame:
    """Map each shipper or receiver name in a ZIP code to its facility's most frequent spelling."""
    name_counts = materialize(
        loads.select(inline(populated_slots(("customer", "zipcode"))), "source_file")
        .distinct()
        .groupBy(
            trimmed("zipcode").alias("scope"), alphanumerics("customer").alias("name")
        )
        .agg(count("*").alias("mentions"))
    ).filter("scope != '' AND name != ''")
    edges = similar_names(name_counts, MIN_LINKED_NAME_LENGTH).selectExpr(
        "concat_ws(' ', name, scope)", "concat_ws(' ', other, scope)"
    )
    members = _with_roots(
        name_counts.withColumn("node", concat_ws(" ", "name", "scope")), edges
    )
    facilities = members.groupBy("root").agg(
        expr("min_by(name, struct(-mentions, name)) AS facility_name"),
        count("*").alias("variants"),
    )
    return lookup_join(members, facilities, ["root"], "inner").selectExpr(
        "scope AS zipcode", "name", "mentions", "facility_name", "variants"
    )


def freight_hub_rank(current_loads: DataFrame) -> DataFrame:
    """Score ZIP codes by PageRank on the origin-destination graph, weighted by load count."""
    trips = current_loads.selectExpr(
        "origin_zip AS origin", "dest_zip AS dest"
    ).dropna()
    edges = trips.groupBy("origin", "dest").agg(count("*").alias("weight"))
    return page_rank(edges).toDF("zipcode", "loads_out", "loads_in", "score")
