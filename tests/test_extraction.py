"""The loads table from documents. The damaged confirmations are made up for the tests."""

import random
import time

import pytest

from haulsheet.functions import fields
from haulsheet.functions.patterns import (
    SEPARATORS,
    LabelledField,
    first_labelled,
    first_match,
)
from haulsheet.operators import extraction
from haulsheet.plans.streams import stream_extract_loads
from haulsheet.plans.texts import extract_loads, extract_with_custom_extractor
from haulsheet.schema import LOAD_COLUMNS
from tests.samples import BROKERS, CONFIRMATION, RECORD
from tests.support import (
    NOON,
    assert_same_rows,
    run_reference_sql,
    create_df,
    texts,
    collect_sorted_tuples,
    write_dataset,
)

EMPTY_RECORD = dict.fromkeys(LOAD_COLUMNS, "")
EMPTY_CARRIER_FIELDS = {
    name: "" for name in LOAD_COLUMNS if name.startswith("carrier_")
}
PICKUP_DATE_PREFIX = "Pickup #1 Pickup Date: 03/04/2024 "

EDGE_CASES = {
    "null text": (None, EMPTY_RECORD),
    "empty text": ("", EMPTY_RECORD),
    "slots go by position": (
        "".join(f"Pickup #{n} Zip: 0000{n} " for n in (7, 2, 9, 4)),
        {
            "pickup_zipcode_1": "00007",
            "pickup_zipcode_2": "00002",
            "pickup_zipcode_3": "00009",
        },
    ),
    "a pickup runs on into the deliveries": (
        CONFIRMATION.replace("**Zip Code:** 04401", ""),
        {"pickup_zipcode_1": "34470"},
    ),
    "terminators ignore word bounds": (
        "Pickup #1 Customer: KANSAS CITY STEEL",
        {"pickup_customer_1": "KANSAS"},
    ),
    "every keyword opens an unnumbered block": (
        "Pickup\n\nCustomer: ACME\n\nPickup Date: 03/04/2024\n\nCity: BANGOR, ME",
        {
            "pickup_customer_1": "ACME",
            "pickup_city_2": "BANGOR",
            "pickup_start_datetime_2": "",
        },
    ),
    "a street without a comma is split early": (
        "Send Invoice to:\n\n12 Oak Street\n\nDover, DE 19901",
        {"broker_address": "12 O", "broker_city": "ak Street\nDover"},
    ),
    "a comma ends the street": (
        "Send Invoice to: 12 Oak Street, Dover, DE 19901",
        {"broker_address": "12 Oak Street", "broker_city": "Dover"},
    ),
    "a plus is no part of an email": (
        "Send Invoice to: a+b@example.com B@example.com",
        {"broker_email": "B@example.com; b@example.com"},
    ),
    "pay needs cents": ("Total To Pay: $900", {"totalCarrierPay": ""}),
    "pay is never negative": ("Total To Pay: -$900.00", {"totalCarrierPay": ""}),
    "a third decimal is cut": (
        "Total To Pay: $1,200.509",
        {"totalCarrierPay": "1200.50"},
    ),
    "the carrier needs its fax label": (
        CONFIRMATION.replace("**Fax:**", ""),
        EMPTY_CARRIER_FIELDS,
    ),
    "a digit spoils the contact": (
        CONFIRMATION.replace("Sam", "S4m"),
        EMPTY_CARRIER_FIELDS,
    ),
    "a later place wins over the carrier's own": (
        CONFIRMATION + "City: RENO, NV 89501 Phone: 775-555-0100 Fax: Contact: Lee",
        {
            "carrier_address": "88 Cedar st #410\nCity",
            "carrier_city": "RENO",
            "carrier_contact": "Lee",
        },
    ),
    "an apostrophe spoils the customer": (
        "Pickup #1 Customer: O'HARE FOODS",
        {"pickup_customer_1": ""},
    ),
    "only a delivery address crosses lines": (
        "Pickup #1 Delivery #1 Address #1: 9 ELM ST\n\nCity: OCALA, FL",
        {"pickup_address_1": "9 ELM ST", "delivery_address_1": "9 ELM ST\nCity"},
    ),
    "any two letters are a state": (
        "Pickup #1 City: Ocala, Florida",
        {"pickup_city_1": "Ocala", "pickup_state_1": "Fl"},
    ),
    "AM and PM hide the window": (
        PICKUP_DATE_PREFIX + "Time: 8:00 AM - 5:00 PM",
        {"pickup_start_datetime_1": "", "pickup_end_datetime_1": ""},
    ),
    "an overnight window ends on its first day": (
        PICKUP_DATE_PREFIX + "Time: 22:00 - 02:00",
        {"pickup_end_datetime_1": "2024-03-04T02:00:00"},
    ),
}


def records(spark, *documents):
    loads_df = extraction.loads_table(
        texts(spark, *documents), create_df(spark, "brokers", BROKERS), NOON
    )
    return [row.asDict() for row in sorted(loads_df.collect())]


@pytest.fixture(scope="module")
def edge_records(spark):
    return dict(
        zip(EDGE_CASES, records(spark, *(text for text, _ in EDGE_CASES.values())))
    )


def test_extracts_complete_confirmation(spark):
    (record,) = records(spark, CONFIRMATION)
    metadata = {"source_file": "doc00000.txt", "processed_at": "2024-03-04T12:00:00"}
    assert record == EMPTY_RECORD | RECORD | metadata
    columns = list(record)
    assert len(columns) == 63 and (columns[0], columns[-1]) == (
        "source_file",
        "processed_at",
    )
    assert columns[20:24] == [
        *(f"pickup_customer_{n}" for n in (1, 2, 3)),
        "pickup_address_1",
    ]


@pytest.mark.parametrize("case", EDGE_CASES)
def test_extraction_edge_cases(edge_records, case):
    expected = EDGE_CASES[case][1]
    assert {name: edge_records[case][name] for name in expected} == expected


@pytest.mark.parametrize("plan", [extract_loads, stream_extract_loads])
def test_written_table_matches_reference_extraction(spark, awkward, plan):
    loads_df = plan(spark, awkward)
    assert loads_df.select("processed_at").distinct().count() == 1
    values_df = loads_df.unpivot("source_file", list(LOAD_COLUMNS), "field", "value")
    values_df = values_df.selectExpr("source_file", "lower(field) AS field", "value")
    assert_same_rows(values_df, run_reference_sql("extracted_values", awkward))


def test_long_partial_matches_avoid_catastrophic_backtracking(spark):
    unlabelled = CONFIRMATION.replace(":", "").replace("$", "").split("**PickUp #1")[0]
    documents = [
        CONFIRMATION.replace("Sam", "S4m") * 300,
        CONFIRMATION + CONFIRMATION.replace("Sam", "S4m") * 300,
        unlabelled.replace("(", "") + "small print " * 30_000,
        "Send Invoice to: " + "12 words without a code, " * 12_000,
        "Send Invoice to: 12 " + "word " * 60_000 + "7 Dover, DE 19901",
        "Send Invoice to: " + "x" * 300_000 + " a@b.example",
        "small print\n\n" * 30_000 + CONFIRMATION,
    ]
    start_time = time.monotonic()
    results = records(spark, *documents)
    assert time.monotonic() - start_time < 30
    assert [record["carrier_mc"] for record in results[:3]] == [
        "",
        "5550123",
        "5550123",
    ]
    assert [record["broker_city"] for record in results[3:5]] == ["", "Dover"]
    assert results[5]["broker_email"] == "a@b.example"
    assert results[6].items() >= RECORD.items()


def test_repeated_labels_are_parsed_in_linear_time(spark):
    carrier_prefix = "Trailer VIN Number: Carrier A MC #: 1 Address: 2 B St "
    carrier_details = "City: Reno, NV 89501 Phone: 1 Fax: "
    documents = [
        "Pickup #1 " + "customer " * 35_000 + "' Customer: LAST",
        "Delivery #1 " + "city " * 60_000 + "' City: Reno, NV",
        "Pickup #1 " + "address #1 " * 30_000 + "' Address #1: 9 ELM ST",
        carrier_prefix + "city " * 60_000,
        carrier_prefix + carrier_details + "contact " * 40_000 + "' Contact: Lee",
        (carrier_prefix + carrier_details).replace(":", "")
        + "Contact Lee Total "
        + "city " * 60_000,
    ]
    start_time = time.monotonic()
    results = records(spark, *documents)
    assert time.monotonic() - start_time < 20
    fields = [
        "pickup_customer_1",
        "delivery_city_1",
        "pickup_address_1",
        *["carrier_contact"] * 3,
    ]
    values = [record[field] for record, field in zip(results, fields)]
    assert values == ["LAST", "Reno", "9 ELM ST", "", "Lee", "Lee"]


@pytest.mark.parametrize(
    "item",
    [
        fields.STOP_CITY_STATE,
        fields.CARRIER_ITEMS[-1],
        LabelledField("Customer", "[A-Z0-9 ]", r"(?<name>[A-Z0-9 ]+?)\s*(?=City|\z)"),
    ],
    ids=lambda item: item.label,
)
def test_linear_label_search_matches_naive_regex(spark, item):
    rng = random.Random(1)
    tokens = [item.label] * 3 + [
        "City",
        "Total",
        " ",
        " ",
        ":",
        "\n",
        "'",
        ",",
        "ab",
        "7",
    ]
    blocks_df = texts(
        spark, *("".join(rng.choices(tokens, k=12)) for _ in range(20_000))
    )
    naive_match = first_match(blocks_df.text, item.label + SEPARATORS + item.value)
    linear_match = first_match(blocks_df.text, r"\A" + first_labelled(item))
    assert (
        blocks_df.filter(naive_match != linear_match).isEmpty()
        and blocks_df.filter(naive_match != "").count() > 1000
    )


def test_recovered_windows_handle_am_pm_and_overnight_times(spark):
    documents_df = texts(
        spark,
        PICKUP_DATE_PREFIX + "Time: 12:00 AM - 5:00 pm",
        PICKUP_DATE_PREFIX + "Time: 10:00 PM - 2:00",
    )
    windows_df = extraction.recovered_windows(extraction.stop_blocks(documents_df))
    assert [
        (str(start), str(end), overnight)
        for *_, start, end, overnight in collect_sorted_tuples(windows_df)
    ] == [
        ("2024-03-04 00:00:00", "2024-03-04 17:00:00", False),
        ("2024-03-04 22:00:00", "2024-03-05 02:00:00", True),
    ]


def test_cargo_extractor_parses_lists_and_tables(spark, tmp_path):
    documents = [
        "**Equipment:** Dry Van\n\n**Weight:** 5,100 lbs",
        "|**Commodity**|rice|",
        "Weight:",
    ]
    folder = write_dataset(tmp_path, load_texts=[{"text": text} for text in documents])
    cargo_df = extract_with_custom_extractor(spark, folder)
    assert collect_sorted_tuples(cargo_df, "equipment", "commodity", "weight_lbs") == [
        ("Dry Van", "", "5100"),
        ("", "rice", ""),
        ("", "", ""),
    ]
