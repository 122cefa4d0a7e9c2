"""Tests that the number of decoded files in memory stays bounded, however many a task reads."""

import weakref

import pytest

from haulsheet.operators import conversion, layout, skew
from haulsheet.plans import catalog
from haulsheet.sources.pdf import page_spans
from tests.samples import pdf
from tests.support import write_dataset

FILE_COUNT = 150
ROW_COUNTS_BY_PLAN = {
    "conversion_status": FILE_COUNT,
    "converter_agreement": 61,
    "convert_complex_pdfs": FILE_COUNT,
    "decode_pdf_pages": FILE_COUNT,
    "convert_pdfs_to_markdown": FILE_COUNT,
    "stream_convert_pdfs": FILE_COUNT,
    "convert_pdfs_to_text": FILE_COUNT,
    "conversion_gate": 1,
    "ingest_confirmations": 0,
}


def limit_decoded_files(monkeypatch, max_files: int) -> None:
    """Decode all files in one task, raising MemoryError if over ``max_files`` are in memory."""
    live_ids = set()

    class Pages(list):
        pass

    def decode(content: bytes) -> list:
        pages = Pages(page_spans(content))
        live_ids.add(id(pages))
        weakref.finalize(pages, live_ids.discard, id(pages))
        if len(live_ids) > max_files:
            raise MemoryError(f"{len(live_ids)} decoded files are held")
        return pages

    monkeypatch.setattr(skew, "has_few_splits", lambda scan: False)
    for module in (conversion, layout):
        monkeypatch.setattr(module, "page_spans", decode)


def write_pdf_dataset(folder, text: str, file_count: int) -> str:
    rows = [
        {"path": f"pdf/source=ACME/{n}.pdf", "content": pdf(text)}
        for n in range(file_count)
    ]
    return write_dataset(folder, pdf_files=rows)


@pytest.mark.parametrize("name", ROW_COUNTS_BY_PLAN)
def test_files_are_decoded_in_bounded_batches(spark, tmp_path, monkeypatch, name):
    limit_decoded_files(monkeypatch, 100)
    rows = catalog()[name](
        spark, write_pdf_dataset(tmp_path, "Load 1", FILE_COUNT)
    ).collect()
    assert len(rows) == ROW_COUNTS_BY_PLAN[name]


def test_large_files_are_decoded_one_at_a_time(spark, tmp_path, monkeypatch):
    limit_decoded_files(monkeypatch, 1)
    statuses_df = catalog()["conversion_status"](
        spark, write_pdf_dataset(tmp_path, "x" * 300_000, 4)
    )
    assert [row.status for row in statuses_df.collect()] == ["converted"] * 4
