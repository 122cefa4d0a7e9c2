"""Tests for listing and reading directory trees on disk."""

import pyarrow as pa
import pytest
from pyarrow import fs

from haulsheet.operators.conversion import convert_pdfs
from haulsheet.sources import files
from tests.samples import pdf
from tests.support import collect_sorted_tuples


@pytest.fixture
def tree(tmp_path):
    (tmp_path / "sub").mkdir()
    for name in ("a.pdf", "b.pdf", "sub/c.pdf.gz"):
        (tmp_path / name).write_bytes(pdf(name))
    return tmp_path


def test_directory_symlinks_are_not_followed(spark, tree):
    (tree / "sub/loop").symlink_to(tree)
    (tree / "dangling.pdf").symlink_to(tree / "nowhere")
    (tree / "linked.pdf").symlink_to(tree / "a.pdf")
    files_df = files.with_content(files.list_tree(spark, f"file://{tree}/"))
    assert dict(collect_sorted_tuples(files_df, "path", "content")) == {
        "a.pdf": pdf("a.pdf"),
        "b.pdf": pdf("b.pdf"),
        "linked.pdf": pdf("a.pdf"),
        "sub/c.pdf.gz": pdf("sub/c.pdf.gz"),
    }


def test_file_deleted_after_listing_reports_per_file_error(spark, tree):
    listing_df = files.list_tree(spark, str(tree))
    (tree / "b.pdf").unlink()
    assert collect_sorted_tuples(convert_pdfs(listing_df), "text", "error") == [
        ("a.pdf\n\n", None),
        (None, "the file cannot be opened"),
    ]


def test_listing_is_consistent_across_filesystems(tree):
    def list_entries(filesystem, folder):
        return sorted(
            (entry.base_name, entry.size)
            for entry in files._iter_entries(filesystem, folder)
        )

    subtree_fs = fs.SubTreeFileSystem(str(tree.parent), fs.LocalFileSystem())
    assert (
        list_entries(subtree_fs, tree.name)
        == list_entries(fs.LocalFileSystem(), str(tree))
        != []
    )
    assert list_entries(subtree_fs, "absent") == []


def test_read_files_yields_batches_of_bounded_size(tree, monkeypatch):
    monkeypatch.setattr(files, "BATCH_BYTES", len(pdf("a.pdf")) + 1)
    listing = pa.record_batch(
        {"path": ["a.pdf", "b.pdf"] * 2 + ["a.pdf"], "root": [str(tree)] * 5}
    )
    batches = list(files._read_files(iter([listing])))
    assert [batch.num_rows for batch in batches] == [2, 2, 1]
    assert all(
        row["content"] == pdf(row["path"])
        for batch in batches
        for row in batch.to_pylist()
    )


def test_text_scan_discovers_all_source_partitions(spark, tmp_path):
    for source in ("007", "ACME"):
        (tmp_path / f"source={source}").mkdir()
        (tmp_path / f"source={source}/a.txt").write_bytes(b"caf\xe9")
    assert collect_sorted_tuples(
        files.scan_texts(spark, str(tmp_path)), "source", "text"
    ) == [
        ("007", "caf\N{REPLACEMENT CHARACTER}"),
        ("ACME", "caf\N{REPLACEMENT CHARACTER}"),
    ]
