"""All personal data here is made up for the tests, or a published example."""

import ipaddress
import re
from collections import Counter
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import lit

from haulsheet.llm import queries
from haulsheet.llm.pseudonyms import feistel_permute, pseudonymize
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    assert_native_plan,
    collect_by_doc_id,
    documents,
)
from tests.support import data_dir, get_executed_plan, read_rows

KEY = "a key for tests"
VALUES = {
    "Jo.Müller+7@mail.example.com": "email",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "3782-822463-10005": "card",
    "4111111111111112": "account",
    "+1 (212) 555-0142": "phone",
    "212-555-0142": "phone",
    "+44 20 7946 0958": "phone",
    "219-09-9999": "ssn",
    "203.0.113.45": "ip",
    "1984-02-29": "date",
    "02/29/1984": "date",
    "29.02.1984": "date",
}
INVALID_PII_TEXT = (
    "2023-02-29, 13/13/2020, 666-12-3456, 256.1.1.1, 1.2.3.4.5, 1700000000001, "
    "DE00370400440532013000, 0.4000000000000002"
)


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def compute_luhn_checksum(value: str) -> int:
    weighted_digits = (
        str(int(digit) * (1 + i % 2))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return sum(map(int, "".join(weighted_digits))) % 10


def shape(value: str) -> list:
    return [(c.isdigit(), c.isupper()) if c.isalnum() else c for c in value]


@pytest.fixture(scope="module")
def pseudonyms(spark):
    rows = pseudonymize(
        documents(spark, [f"é ({value})." for value in VALUES]), KEY
    ).collect()
    assert [row.pii_kinds for row in sorted(rows)] == [
        [kind] for kind in VALUES.values()
    ]
    return dict(zip(VALUES, (row.text[3:-2] for row in sorted(rows))))


def test_pseudonyms_differ_from_originals_and_preserve_format_and_validity(pseudonyms):
    for value, pseudonym in pseudonyms.items():
        assert pseudonym != value and shape(pseudonym) == shape(value)
        if VALUES[value] in ("card", "account"):
            assert compute_luhn_checksum(pseudonym) == compute_luhn_checksum(value)
        if VALUES[value] == "iban":
            rearranged_iban = (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
            assert int("".join(str(int(c, 36)) for c in rearranged_iban)) % 97 == 1
    assert ipaddress.ip_address(pseudonyms["203.0.113.45"])


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (212) 555-0142"]) == "1" + extract_digits(
        pseudonyms["212-555-0142"]
    )
    expected_date = date.fromisoformat(pseudonyms["1984-02-29"])
    assert (
        datetime.strptime(pseudonyms["02/29/1984"], "%m/%d/%Y").date() == expected_date
    )
    assert (
        datetime.strptime(pseudonyms["29.02.1984"], "%d.%m.%Y").date() == expected_date
    )


def test_pseudonymization_is_reversible_only_with_same_key(spark):
    text = f"{' and 42,'.join(VALUES)}\n{INVALID_PII_TEXT}"
    pseudonymized_text = collect_by_doc_id(
        pseudonymize(documents(spark, [text]), KEY), "text"
    )[0]
    assert pseudonymized_text.endswith(INVALID_PII_TEXT) and not any(
        value in pseudonymized_text for value in VALUES
    )
    for key in (KEY, "another key"):
        restored_text = collect_by_doc_id(
            pseudonymize(documents(spark, [pseudonymized_text]), key, inverse=True),
            "text",
        )[0]
        assert (restored_text == text) == (key == KEY)


def test_feistel_network_permutes_entire_domain(spark):
    domain = sorted(map(list, product(range(7), range(10), range(3))))
    df = spark.createDataFrame(
        [(list(zip(values, (7, 10, 3))),) for values in domain],
        "numerals array<struct<value: int, radix: int>>",
    )
    outputs = [
        output
        for (output,) in df.select(feistel_permute(df.numerals, lit(KEY))).collect()
    ]
    assert outputs != domain and sorted(outputs) == domain


def test_replaces_only_pii_in_sample_documents(spark):
    dataset_dir = data_dir("sf0.01")
    result_df = queries.pseudonymized_texts(spark, dataset_dir)
    assert_native_plan(result_df)
    assert "Exchange" not in get_executed_plan(result_df)
    pseudonymized_texts, replacements = collect_by_doc_id(result_df, "text"), set()
    pii_pattern = re.compile(r"[\w.]+@[\w.]+|\d{16}|\+1 \(\d+\) [\d-]+|\d+(\.\d+){3}")
    for row in read_rows(dataset_dir, "documents"):
        input_text, output_text = row["text"], pseudonymized_texts[row["doc_id"]]
        assert pii_pattern.sub("", input_text) == pii_pattern.sub("", output_text)
        replacements |= {
            (match[0], output_text[slice(*match.span())])
            for match in pii_pattern.finditer(input_text)
        }
    assert all(value != pseudonym for value, pseudonym in replacements)
    assert (
        30
        < len(replacements)
        == len(dict(replacements))
        == len(set(dict(replacements).values()))
    )


def test_handles_edge_case_rows_conflicting_columns_and_selected_pii_kinds(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "1" * 50_000 + " a." * 50_000 + "a@" * 20_000),
        (21, "212-555-0142"),
    ]
    corpus_df = documents(spark, rows, clashing=True).selectExpr(
        "*", "'old' AS pii_kinds"
    )
    result = pseudonymize(corpus_df, KEY, kinds=["email", "card"]).collect()
    assert Counter(row[:-1] for row in result) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in rows
    )
    assert all(row.pii_kinds == [] for row in result)
    assert pseudonymize(documents(spark, []), KEY).isEmpty()
    with pytest.raises(ValueError, match="key"):
        pseudonymize(corpus_df, "")
