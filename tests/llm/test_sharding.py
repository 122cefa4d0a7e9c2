import zlib
from collections import Counter, defaultdict

from pyspark.sql.functions import col, octet_length

from haulsheet.llm import queries, sharding
from haulsheet.llm.sharding import assign_shards, plan_ranges, write_shards
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    assert_native_plan,
    documents,
)
from tests.support import data_dir, read_rows


def assign_shards_by_text(corpus_df, num_shards: int):
    return assign_shards(
        corpus_df, num_shards, octet_length("text"), col("text"), col("doc_id")
    )


def assert_contiguous_positions(rows) -> None:
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_shards_are_balanced_and_contain_all_sample_documents(spark):
    dataset_dir = data_dir("sf0.1")
    result_df = queries.balanced_shards(spark, dataset_dir)
    assert_native_plan(result_df)
    rows = result_df.collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(dataset_dir, "documents")
    }
    assert sorted(row[:4] for row in rows) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    )
    assert_contiguous_positions(rows)
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in rows:
        shard_sizes[row.shard] += row.size
        shards_by_text[texts[row.doc_id]].add(row.shard)
    mean_size = shard_sizes.total() / 16
    assert sorted(shard_sizes) == list(range(16))
    assert all(abs(size - mean_size) <= mean_size / 16 for size in shard_sizes.values())
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_hot_key_is_split_regardless_of_input_partitioning(spark):
    corpus_df = documents(
        spark, ["same text" if n % 3 == 0 else f"text {n:04}" for n in range(6000)]
    )
    rows = sorted(assign_shards_by_text(corpus_df, 8).collect())
    assert rows == sorted(assign_shards_by_text(corpus_df.coalesce(1), 8).collect())
    assert_contiguous_positions(rows)
    assert all(
        abs(count - 750) < 40 for count in Counter(row.shard for row in rows).values()
    )


def test_oversized_ranges_are_split_again_after_undersampling(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SAMPLES_PER_RANGE", 1)
    keys_df = spark.range(3200).selectExpr("lpad(id, 5, '0') AS key", "1L AS size")
    ranges = plan_ranges(keys_df, shards=1)
    assert sum(key_range.rows for key_range in ranges) == 3200
    assert max(key_range.size for key_range in ranges) <= 2 * 3200 / 64


def test_writes_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    corpus_df = documents(spark, EDGE_CASE_ROWS, clashing=True).selectExpr(
        "*", "'old' AS slot"
    )
    write_shards(assign_shards_by_text(corpus_df, 4), str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter(row[:-2] for row in rows) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in EDGE_CASE_ROWS
    )
    assert_contiguous_positions(rows)


def test_empty_table_and_empty_texts(spark):
    assert assign_shards_by_text(documents(spark, []), 4).isEmpty()
    assert sorted(
        row.slot
        for row in assign_shards_by_text(documents(spark, ["", None]), 4).collect()
    ) == [0, 1]
