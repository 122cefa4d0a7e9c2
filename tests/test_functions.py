"""Tests for text, time and path column expressions."""

import random
import re
from datetime import datetime, timedelta, timezone
from urllib.parse import quote

import pytest
from pyspark.sql.functions import col

from haulsheet.functions import paths, segments, text, times


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on a list of strings or string tuples."""

    def evaluate(function, values):
        rows = [value if isinstance(value, tuple) else (value,) for value in values]
        columns = [f"c{n}" for n in range(len(rows[0]))]
        df = spark.createDataFrame(
            rows, ", ".join(f"{name} string" for name in columns)
        )
        return [row[0] for row in df.select(function(*map(col, columns))).collect()]

    return evaluate


CASES = {
    text.strip_emphasis: {"a*b ***c***": "a*b c", "**a** *": "a *", "*****": ""},
    text.canonical_labels: {
        "PICKUP del.date": "Pickup Delivery Date",
        "PICKUPS PICKUPé xPICKUP": "PICKUPS PICKUPé xPickup",
        "DEL.\n\xa0DATE MIAMI LAKE,S": "Delivery Date Miami Lakes",
    },
    text.collapse_whitespace: {
        "a \t\xa0b\tc": "a b c",
        "a\r\n\rb\r\r\n": "a\n\nb\n\n",
        "a\n\r\n\n\nb": "a\n\nb",
        "": "",
        None: None,
    },
    text.join_wrapped_lines: {
        "AB\nCD\nef": "AB CD\nef",
        "é\nA\n1\nÉ": "é A 1\nÉ",
        "a \nB.\nC\n\nD": "a \nB.\nC\n\nD",
        "\U0001d400\nA\U0001f69a\nB": "\U0001d400 A\U0001f69a\nB",
    },
    text.clean_lines: {
        " a \n\n\x1f\x0bb\x1cc\x85d\n": "a\nb\nc\nd",
        "d\N{EM SPACE}\N{PARAGRAPH SEPARATOR}e\N{EM SPACE}f": "d\ne\N{EM SPACE}f",
        "\U0001f69a\x00é\r\x7f\x1e\U0001f69a": "\U0001f69a\x00é\r\x7f\n\U0001f69a",
        "é" * 100_000: "é" * 100_000,
        "": "",
        None: None,
    },
    text.normalize_text: {
        None: "",
        " \n": "",
        "AB\r\n\r\nCD": "AB\nCD",
        "AB\nCD": "AB CD",
    },
    text.folded: {
        None: None,
        " \t\u3000": None,
        "\xa0Él A\n": "él a",
        "\ufeff": "\ufeff",
    },
    text.is_filled: {None: False, "": False, "\x85 ": False, " .": True, "\x1f": True},
    times.combine_datetime: {
        ("3/4/2024", "5:00 pm"): "2024-03-04T17:00:00",
        ("03/04/2024", "12:05:09 AM"): "2024-03-04T00:05:09",
        ("03/04/2024", "12:5 PM"): "2024-03-04T12:05:00",
        ("3/10/2024", "2:30"): "2024-03-10T02:30:00",
        ("2/29/2024", "23:59:59"): "2024-02-29T23:59:59",
        ("3/4/24", "08:00"): "",
        ("2/30/2024", "08:00"): "",
        ("1/1/0000", "08:00"): "",
        ("3/4/2024", "24:00"): "",
        ("3/4/2024", "0800"): "",
        ("3/4/2024", "8:00:60"): "",
        ("3/4/2024", "13:00 PM"): "",
        (None, "08:00"): "",
        ("3/4/2024", None): "",
    },
    paths.mirror_path: {
        "pdf/source=A/sub/b.v2.PDF": "txt/source=A/sub/b.v2.txt",
        "old/pdf/a.pdf": "old/pdf/a.txt",
        "pdf/pdf/.pdf": "txt/pdf/.txt",
    },
    paths.is_pdf: {
        "a.Pdf": True,
        "a.pdf\n": False,
        "a_pdf": False,
        "a.pdf.part": False,
    },
    paths.source_of: {"/x/pdf/source=A B/source=C/f": "A B", "resource=A/f": ""},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_functions_return_expected_values(apply, function):
    assert apply(function, list(CASES[function])) == list(CASES[function].values())


def test_combine_datetime_matches_strptime(apply):
    def parse_datetime(date, time):
        for time_format in ("%H:%M", "%H:%M:%S", "%I:%M %p", "%I:%M:%S %p"):
            try:
                return datetime.strptime(
                    f"{date} {time}", f"%m/%d/%Y {time_format}"
                ).isoformat()
            except ValueError:
                pass
        return ""

    rng = random.Random(1)

    def join_random_numbers(separator, *limits):
        widths = [1, 2, 2, 2, 2, 3]
        return separator.join(
            f"{rng.randrange(n):0{rng.choice(widths)}}" for n in limits
        )

    cases = [
        (
            f"{join_random_numbers('/', 14, 33)}/{rng.choice([1900, 2023, 2024])}",
            join_random_numbers(":", *[26, 62, 62][: rng.randint(1, 3)])
            + rng.choice(["", " am", " PM"]),
        )
        for _ in range(3000)
    ]
    assert apply(times.combine_datetime, cases) == [
        parse_datetime(*case) for case in cases
    ]


def test_url_encoding_escapes_only_unsafe_ascii(apply):
    ascii_chars = "".join(map(chr, range(128)))
    expected = [
        quote(ascii_chars, safe="/-_.!~*'():@&=+$,;"),
        "ñ\xa0\U0001f69a%20%25",
        "",
    ]
    assert apply(paths.url_encoded, [ascii_chars, "ñ\xa0\U0001f69a %", ""]) == expected


def test_splitting_into_segments_preserves_all_text(apply):
    actual = apply(
        lambda value: segments.pieces(value, "#"), ["", "a", "#a", "a#b#c##", "##"]
    )
    assert actual == [[""], ["a"], ["#a"], ["a#b", "#c", "#", "#"], ["#", "#"]]


@pytest.mark.parametrize("ends", [["Total", "Send In"], ["#", "to|se"]])
def test_section_between_matches_naive_regex(apply, ends):
    rng = random.Random(1)
    tokens = [
        "To:",
        "TOTAL",
        "t",
        "to",
        "send in",
        "s",
        "#",
        " ",
        "\n",
        "é",
        "\U0001f69a",
    ]
    values = ["".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(3000)]
    naive_pattern = re.compile(rf"(?is)To:(.*?)(?={'|'.join(ends)}|\Z)")
    expected = [
        match[1] if (match := naive_pattern.search(value)) else "" for value in values
    ]
    sections = apply(
        lambda value: segments.section_between(value, "To:", ends), [None, *values]
    )
    assert sections == [None, *expected]


def test_processed_at_is_utc_with_second_precision(spark):
    now = datetime(2024, 3, 9, 21, 30, 5, 999, timezone(timedelta(hours=-5)))
    assert (
        spark.range(1).select(times.stamp_processed_at(now)).first()[0]
        == "2024-03-10T02:30:05"
    )
