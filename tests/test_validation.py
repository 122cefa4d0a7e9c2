"""Tests for load validation using injected data errors."""

import pytest

from haulsheet.jobs.reporting import GateFailed
from haulsheet.jobs.validate import correct, require_no_failures, validate
from haulsheet.operators import matching, validation
from haulsheet.plans.inputs import stored, truth
from haulsheet.sources.tables import read_table, truth_table
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    create_df,
    read_rows,
    collect_sorted_tuples,
)

FIELDS = ("loadconfirmationnumber", "carrier_name", "carrier_fax")


def report(spark, truth_values, *loads):
    stored_df = spark.createDataFrame(list(loads))
    result = validate(
        truth_table(spark, [dict(zip(FIELDS, truth_values))], FIELDS), stored_df, FIELDS
    )
    return {
        row.field: (row.status, row.expected, row.actual)
        for row in result.report.collect()
    }


def test_tolerates_case_surrounding_whitespace_and_missing_columns(spark):
    load = {
        "loadConfirmationNumber": " ab-12",
        "carrier_name": "ÉCLAIR\t",
        "extra": "x",
    }
    assert report(spark, ("AB-12", "éclair", " "), load) == {
        "loadconfirmationnumber": ("match", "AB-12", "ab-12"),
        "carrier_name": ("match", "éclair", "éclair"),
        "carrier_fax": ("match", " ", None),
    }


def test_non_string_values_are_compared_as_strings(spark):
    load = {"loadConfirmationNumber": 7, "carrier_name": 900.0, "carrier_fax": 0}
    results = report(spark, ("7", "900.00", "0"), load)
    assert [results[field][0] for field in FIELDS] == ["match", "mismatch", "match"]


def test_target_is_record_with_min_source_file(spark):
    loads = [
        {"loadConfirmationNumber": "7", "source_file": f, "carrier_name": f}
        for f in "aZb"
    ]
    assert report(spark, ("7", "a"), *loads)["carrier_name"] == ("mismatch", "a", "z")


def test_blank_join_keys_never_match(spark):
    results = report(
        spark, ("", "x"), {"loadConfirmationNumber": "", "carrier_name": "x"}
    )
    assert {(status, actual) for status, _, actual in results.values()} == {
        ("missing_record", None)
    }


def test_validation_gate_counts_injected_errors(spark):
    loads = [
        {"source_file": f"f{n}", "loadconfirmationnumber": str(n)} for n in range(6)
    ]
    truth_df = create_df(
        spark,
        "keyed_loads",
        [*loads, loads[0] | {"carrier_mc": "1", "broker_fax": "2"}],
    )
    stored_df = create_df(spark, "stored_loads", loads[:5] * 2)
    pairs_df = validation.pair_with_targets(truth_df, stored_df)
    assert collect_sorted_tuples(validation.validation_gate(pairs_df)) == [
        (7, 1, 1, 244, 2, 43, False)
    ]
    with pytest.raises(GateFailed, match="43 fields"):
        require_no_failures(validate(truth_df, stored_df).failed_fields)
    assert collect_sorted_tuples(validation.validation_gate(pairs_df.limit(0))) == [
        (0, 0, 0, 0, 0, 0, True)
    ]


def test_only_strings_are_normalized(spark):
    df = spark.sql("SELECT ' A ' AS `a.b`, '' AS blank, 7 AS n")
    assert validation.normalize_strings(df).collect() == [("a", None, 7)]


@pytest.mark.parametrize("small_group", [0, 1, 3])
def test_indexed_matching_equals_brute_force(spark, awkward, small_group):
    inputs = truth(spark, awkward), stored(spark, awkward)
    matches_df = matching.match_missing_records(*inputs, small_group)
    assert matches_df.filter(f"candidates > {small_group}").count() > 10
    assert_same_rows(matches_df, run_reference_sql("match_missing_records", awkward))


def test_corrections_are_written_audited_and_idempotent(spark, awkward, tmp_path):
    loads_path = str(tmp_path / "loads")
    audit_path = str(tmp_path / "audit")
    changes = correct(
        stored(spark, awkward), truth(spark, awkward), loads_path, audit_path
    ).collect()
    expected_by_file = {
        row["source_file"]: row for row in read_rows(awkward, "stored_loads")
    }
    audit_rows = [(*row[:2], *change) for row in changes for change in zip(*row[2:])]
    for source_file, _, field, old_value, new_value in audit_rows:
        assert expected_by_file[source_file][field] == old_value
        expected_by_file[source_file][field] = new_value
    assert audit_rows and collect_sorted_tuples(
        read_table(spark, audit_path)
    ) == sorted(audit_rows)
    expected_rows = [
        tuple(expected_by_file[source_file].values())
        for source_file in sorted(expected_by_file)
    ]
    assert collect_sorted_tuples(read_table(spark, loads_path)) == expected_rows
    correct(
        read_table(spark, loads_path), truth(spark, awkward), loads_path, audit_path
    )
    assert read_table(spark, audit_path).isEmpty()
