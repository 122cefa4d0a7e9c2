"""A confirmation and a PDF writer. All companies, people and numbers are made up for the tests."""

import re
import zlib

CONFIRMATION = """\
**Trip #:** 700412
**Trailer VIN Number:**
**Carrier** NORTHWIND HAULING LLC
**MC #:** 5550123
**Address:** 88 Cedar st #410
**City:** EL PASO, TX 79901
**Phone:** 915-555-0142
**Fax:**
**Contact:** Sam Rivera (dispatcher
**Truck VIN Number:**
**PickUp #1**
**Customer:** HARBOR PRINT WORKS **PickUp Date:** 03/04/2024
**Address #1:** 17 MILL RD **PickUp Time:** 08:00 - 23:00
**City:** BANGOR, ME **Zip Code:** 04401
**Delivery #1**
**Customer:** GULF DEPOT **Del. Date:** 03/06/2024
**Address #1:** 950 BAY ST **Delivery Time:** 12:00 - 12:00
**City:** OCALA, FL **Zip Code:** 34470
**Delivery #2**
**Customer:** SOUTH COAST P&D **Del. Date:** 03/06/2024
**Address #1:** 4100 Ridge Blvd **Delivery Time:** 19:00 - 19:00
**City:** FORT MYERS, FL **Zip Code:** 33901
**Send Invoice to:**
Acme Cargo Desk Inc.
500 NW 12 Court Suite 300
Miami Lake,s, FL 33014
Tel: 305-555-0100 Fax: 305-555-0101
ops@example.com billing@example.com ops@example.com
**Total Carrier Pay:** $2,450.00
""".replace("\n", "\n\n")

BROKERS = [{"source": "ACME", "broker_name": "Acme Cargo Desk Inc."}]


def _build_stop_fields(
    stop_type: str, stop_number: int, *values: str
) -> dict[str, str]:
    fields = (
        "customer",
        "address",
        "city",
        "state",
        "zipcode",
        "start_datetime",
        "end_datetime",
    )
    return {
        f"{stop_type}_{field}_{stop_number}": value
        for field, value in zip(fields, values, strict=True)
    }


# Expected non-empty fields of the record extracted from CONFIRMATION.
RECORD = {
    "broker_name": "Acme Cargo Desk Inc.",
    "broker_phone": "305-555-0100",
    "broker_fax": "305-555-0101",
    "broker_address": "500 NW 12 Court Suite 300",
    "broker_city": "Miami Lakes",
    "broker_state": "FL",
    "broker_zipcode": "33014",
    "broker_email": "billing@example.com; ops@example.com",
    "loadConfirmationNumber": "700412",
    "totalCarrierPay": "2450.00",
    "carrier_name": "NORTHWIND HAULING LLC",
    "carrier_mc": "5550123",
    "carrier_address": "88 Cedar st #410",
    "carrier_city": "EL PASO",
    "carrier_state": "TX",
    "carrier_zipcode": "79901",
    "carrier_phone": "915-555-0142",
    "carrier_contact": "Sam Rivera (dispatcher",
    **_build_stop_fields(
        *("pickup", 1, "HARBOR PRINT WORKS", "17 MILL RD", "BANGOR", "ME", "04401"),
        *("2024-03-04T08:00:00", "2024-03-04T23:00:00"),
    ),
    **_build_stop_fields(
        *("delivery", 1, "GULF DEPOT", "950 BAY ST", "OCALA", "FL", "34470"),
        *("2024-03-06T12:00:00", "2024-03-06T12:00:00"),
    ),
    **_build_stop_fields(
        *(
            "delivery",
            2,
            "SOUTH COAST P&D",
            "4100 Ridge Blvd",
            "FORT MYERS",
            "FL",
            "33901",
        ),
        *("2024-03-06T19:00:00", "2024-03-06T19:00:00"),
    ),
}


def build_stream_object(
    data: bytes, deflate: bool = False, entries: bytes = b""
) -> bytes:
    if deflate:
        data = zlib.compress(data)
        entries = entries + b" /Filter /FlateDecode"
    return b"<< %s /Length %d >>\nstream\n%s\nendstream" % (entries, len(data), data)


def build_pdf_from_objects(objects: dict[int, bytes], trailer: bytes = b"") -> bytes:
    """Build a PDF with a plain xref table, using object 1 as the catalog."""
    body, xref_entries = b"%PDF-1.4\n", b""
    for object_number, content in sorted(objects.items()):
        xref_entries += b"%d 1\n%010d 00000 n \n" % (object_number, len(body))
        body += b"%d 0 obj\n%s\nendobj\n" % (object_number, content)
    trailer_section = b"trailer\n<< /Root 1 0 R %s >>\nstartxref\n%d\n%%%%EOF\n" % (
        trailer,
        len(body),
    )
    return body + b"xref\n" + xref_entries + trailer_section


def build_pdf_from_streams(
    *streams: bytes, deflate: bool = False, trailer: bytes = b""
) -> bytes:
    """Build a PDF with one page per content stream, writing the page objects in reverse order."""
    object_numbers = [5 + 2 * n for n in reversed(range(len(streams)))]
    objects = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /Kids [%s] >>"
        % b" ".join(b"%d 0 R" % n for n in object_numbers),
        3: b"<< /Type /Font /BaseFont /Helvetica >>",
        4: b"<< /Type /Font /BaseFont /Helvetica-Bold >>",
    }
    page_entries = (
        b"/Type /Page /Parent 2 0 R /Resources << /Font << /F1 3 0 R /F2 4 0 R >> >>"
    )
    for object_number, stream in zip(object_numbers, streams):
        objects[object_number] = b"<< %s /Contents %d 0 R >>" % (
            page_entries,
            object_number + 1,
        )
        objects[object_number + 1] = build_stream_object(stream, deflate)
    return build_pdf_from_objects(objects, trailer)


def shown(line: str, x: float = 54, y: float = 750, size: float = 9) -> bytes:
    """Build a PDF text object for one line, rendering text between ``**`` markers in bold."""
    text_operators = b""
    for n, text in enumerate(line.split("**")):
        if text:
            escaped = re.sub(rb"[()\\]", rb"\\\g<0>", text.encode("cp1252"))
            escaped = re.sub(rb"[^ -~]", lambda match: b"\\%03o" % match[0][0], escaped)
            text_operators += b"/F%d %g Tf (%s) Tj " % (1 + n % 2, size, escaped)
    return b"BT %g %g Td %sET\n" % (x, y, text_operators)


def pdf(*pages: str, **options) -> bytes:
    """Build a PDF that renders each page's non-empty lines from top to bottom."""
    page_lines = ([line for line in page.split("\n") if line] for page in pages)
    streams = (
        b"".join(shown(line, y=750 - 14 * n) for n, line in enumerate(lines))
        for lines in page_lines
    )
    return build_pdf_from_streams(*streams, **options)
