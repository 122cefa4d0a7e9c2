"""Small tables full of ties, repeats, hot keys and garbled documents, all made up for the tests."""

import random
import re
from datetime import datetime, timedelta

from haulsheet.schema import (
    LOAD_FIELDS,
    ROUTE_ORDER,
    STOP_PARTS,
    TRUTH_FIELDS,
    stop_field,
)
from tests.samples import CONFIRMATION
from tests.support import NOON

TEXT_FRAGMENTS = (
    *(
        "Trip #",
        "trip#:",
        "Trailer VIN Number",
        "Truck VIN Number",
        "Carrier ",
        "Carriers",
        "MC #",
    ),
    *(
        "Address",
        "Address #1",
        "City",
        "Phone",
        "Fax",
        "Tel",
        "Contact",
        "Customer",
        "Zip",
        "Time",
    ),
    *(
        "PICKUP",
        "Pickup #2",
        "Pick Up",
        "Pick Date",
        "Pick Time",
        "delivery",
        "Delivery # 3",
    ),
    *(
        "Del.\nDate",
        " Delivery Time",
        "Total",
        "Total To Pay",
        "Send Invoice to:",
        "Please Sign",
    ),
    *(
        "Special Instructions",
        "miami lake,s",
        "12 Oak Street",
        "Dover, DE 19901",
        ", de19901",
    ),
    *("(305) 555-0100", "a.b@c.example", "x@y", "@", "$1,200.509", "-$9.00"),
    *("2/30/2024", "3/10/2024", "3/4/24"),
    *(
        "02:30 - 1:5:7",
        "12:15 am-12:40 PM",
        "13:00 PM - 24:00",
        "0:00 AM - 8:00:60",
        "1234567 ",
    ),
    *(
        "\n",
        "\n\n",
        "\r\n",
        "\r",
        " ",
        "  ",
        "\t",
        "\xa0",
        "\x0b",
        "\x85",
        "\u2003",
        "\u2028",
    ),
    *(
        ":",
        ": ",
        ",",
        ".",
        "-",
        "#",
        "'",
        "|",
        "*",
        "**",
        "***",
        "é",
        "_",
        "\U00020000",
        "7",
        "A",
    ),
)
WHITESPACE_PADDING = ("",) * 6 + (" ", "\t", "\n", "\u2003", "\xa0")
SOURCES = ("ACME", "ACME", "acme", "BOLT", "CRUX")
CUSTOMERS = ("Gulf Depot", "HARBOR PRINT WORKS", "AB-CDEFG", "--", "Peña & Sons")
WORDS = ("Bangor", "BANGOR", "Él Paso")
RULE_COLUMNS = ("rule_id", "source", "field_name", "label", "value_kind")


def _random_malformed_text(rng: random.Random) -> str:
    tokens = re.findall(r"\w+|\W", CONFIRMATION * rng.choice([1, 1, 1, 2]))
    for _ in range(rng.choice([2, 10, 40])):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.choice([0, 0, 1, 4])] = rng.choices(
            TEXT_FRAGMENTS, k=rng.randrange(3)
        )
    text = "".join(tokens)
    for old, new in (
        (":", ""),
        ("\n\n", "\n"),
        ("**", ""),
        ("p #1", "p"),
        ("y #", "y "),
    ):
        if rng.random() < 0.2:
            text = text.replace(old, new)
    return text.replace("Invoice to", "Invoice to:")


def _generate_load_texts(rng: random.Random) -> list[dict]:
    address_fragments = (
        "12 ",
        "3456789 ",
        "Oak",
        " ",
        "\n",
        ",",
        ", DE 19901",
        "#4",
        ".",
        ";",
        "\u2003",
    )
    texts = [
        None,
        "",
        " \n\x1f ",
        *(_random_malformed_text(rng) for _ in range(900)),
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(60)))
            for _ in range(500)
        ),
        *(
            "Send Invoice to:" + "".join(rng.choices(address_fragments, k=14))
            for _ in range(600)
        ),
    ]
    return [
        {
            "text": text,
            "source": rng.choice(SOURCES),
            "modificationtime": NOON + timedelta(hours=rng.randrange(0, 72, 6)),
        }
        for text in texts
    ]


def _random_timestamp(rng: random.Random) -> str:
    if rng.random() < 0.1:
        date_str = rng.choice(["2024-02-30", "0000-01-01", "2024-3-4", "2024-03-04"])
        return date_str + rng.choice(
            ["T24:00:00", "T08:00:60", " 08:00:00", "T08:00:00Z", ""]
        )
    hours = rng.choice([0, 1, 24, 48, 49, 96, 720, 768, 1440, 2200])
    timestamp = datetime(2024, 3, 8, 2, 30) + timedelta(
        hours=hours, seconds=rng.choice([-1, 0, 0, 1])
    )
    return timestamp.isoformat()


def _random_name(rng: random.Random) -> str:
    chars = list(rng.choice(CUSTOMERS))
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(chars) + 1)
        chars[pos : pos + rng.randrange(2)] = rng.choices("OR", k=rng.randrange(2))
    return "".join(chars)


def _random_field_value(rng: random.Random, field: str) -> str | None:
    choices = {
        "number": ["TBD", "tbd", *(f"L-{rng.randrange(260)}" for _ in range(4))],
        "pay": [
            "0.00",
            "100.00",
            "100.00",
            "200.00",
            "200.01",
            "1250.55",
            "9" * 16 + ".99",
            "9.0",
        ],
        "_mc": ["7", "7", "07", str(rng.randrange(90)), str(rng.randrange(90))],
        "phone": ["000-000-0000", "555-0100", f"(915) 555-{rng.randrange(2000):04}"],
        "fax": ["", f"915555{rng.randrange(2000):04}"],
        "state": ["TX", "tx", "ME", "Texas"],
        "zipcode": ["04401", "04401", "79901", "34470", "4401"],
        "datetime": [_random_timestamp(rng)],
        "customer": [_random_name(rng)],
    }
    values = next((v for key, v in choices.items() if key in field), WORDS)
    if rng.random() < 0.08:
        return rng.choice([None, "", " ", "\u2003"])
    return (
        rng.choice(WHITESPACE_PADDING)
        + rng.choice(values)
        + rng.choice(WHITESPACE_PADDING)
    )


def _generate_loads(rng: random.Random) -> list[dict]:
    loads = []
    for n in range(500):
        if loads and rng.random() < 0.4:
            changed_fields = rng.sample(LOAD_FIELDS, rng.choice([0, 0, 1, 5]))
            record = rng.choice(loads[-3:]) | {
                field: _random_field_value(rng, field) for field in changed_fields
            }
        else:
            record = {field: _random_field_value(rng, field) for field in LOAD_FIELDS}
            for stop_type, stop_number in ROUTE_ORDER:
                if rng.random() < (0.1 if stop_number == 1 else 0.7):
                    for part in STOP_PARTS:
                        record[stop_field(stop_type, part, stop_number)] = rng.choice(
                            [None, " "]
                        )
        processed_at = f"2024-{rng.choice([1, 2, 3, 5, 9, 9, 9]):02}-01T00:00:00"
        source_metadata = {
            "source_file": f"{rng.choice('ffffFé')}{n:03}",
            "source": rng.choice(SOURCES),
        }
        loads.append(record | source_metadata | {"processed_at": processed_at})
    loads[0]["loadconfirmationnumber"] = "700412"
    return loads + rng.choices(loads, k=60) + [loads[1]] * 100


def _generate_truth_records(rng: random.Random, loads: list[dict]) -> list[dict]:
    truth_records = [{}]
    for record in rng.choices(loads, k=200):
        truth_record = {
            field: record[field] and record[field].upper() for field in TRUTH_FIELDS
        }
        for field in rng.sample(TRUTH_FIELDS, rng.choice([0, 2, 20])):
            truth_record[field] = _random_field_value(rng, field)
        if rng.random() < 0.5:
            truth_record["loadconfirmationnumber"] = rng.choice([None, " ", "unknown"])
        truth_records.append(truth_record)
    return truth_records


def _generate_pdf_pages(rng: random.Random) -> list[dict]:
    decoded_pages = {
        (
            f"p{rng.randrange(40)}.pdf",
            rng.randint(1, 4),
            NOON + timedelta(days=rng.randrange(3)),
        ): (
            rng.choice([1, 2, 3, 3]),
            rng.choice([None, "", " ", "one", "two\n"]),
        )
        for _ in range(220)
    }
    columns = ("path", "page_no", "decoded_at", "page_count", "page_text")
    rows = [dict(zip(columns, (*key, *value))) for key, value in decoded_pages.items()]
    return rows + rng.choices(rows, k=40)


def _generate_file_rows(
    rng: random.Random, root_dirs: list[str], suffixes: list[str]
) -> list[dict]:
    return [
        {
            "path": f"{root_dir}/source=A/f{n}{suffix}",
            "source": rng.choice(SOURCES),
            "modificationtime": NOON + timedelta(days=rng.randrange(3)),
            "content": rng.choice([b"", b"a", b"b"]),
        }
        for root_dir in root_dirs
        for n in range(30)
        for suffix in suffixes
        if rng.random() < 0.4
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    loads = _generate_loads(rng)
    rules = [
        ("number", "Trip #", "code"),
        ("number", "trip#", "code"),
        ("pay", "Total To Pay", "number"),
        ("pay", "Pay", "number"),
        ("phone", "(305)", "code"),
        ("contact", "CONTACT", "code"),
        ("city", "City", "line"),
        ("never", "", "line"),
        ("never", "Trip", "word"),
        ("never", r"\E.*[", "line"),
    ]
    return {
        "load_texts": _generate_load_texts(rng),
        "stored_loads": loads,
        "keyed_loads": _generate_truth_records(rng, loads),
        "pdf_pages": _generate_pdf_pages(rng),
        "pdf_files": _generate_file_rows(
            rng, ["pdf", "old/pdf"], [".pdf", ".PDF", ".v2.Pdf", ".pdf.part"]
        ),
        "text_files": _generate_file_rows(rng, ["txt"], [".txt", ".TXT", ".v2.txt"]),
        "carriers": [
            {
                "carrier_mc": "7",
                "carrier_name": "B.A.N.G.O.R",
                "carrier_phone": "5550100",
            },
            {"carrier_mc": "07", "carrier_name": "--"},
        ],
        "brokers": [
            {"source": "ACME", "broker_name": "ACME Cargo Desk Inc."},
            {"source": "BOLT", "broker_name": "Cargo (Desk) + Co"},
        ],
        "field_rules": [
            dict(zip(RULE_COLUMNS, (-n, "ACME", *rule))) for n, rule in enumerate(rules)
        ],
        "zip_places": [
            dict(zip(("zipcode", "city", "state", "latitude", "longitude"), place))
            for place in (
                ("04401", "Bangor", "ME", 44.8, -68.8),
                ("79901", " él paso", "TX", 31.8, -106.5),
                ("34470", "", "TX", 29.2, None),
            )
        ],
    }
