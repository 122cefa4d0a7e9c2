"""Tests for reading and overwriting tables, and for the shared working directory."""

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from haulsheet.sources import tables, workspace
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
@pytest.mark.parametrize("in_catalog", [False, True])
def test_overwrite_replaces_rows_and_keeps_old_columns(
    spark, tmp_path, in_catalog, table_format
):
    table = f"merged_{table_format}" if in_catalog else str(tmp_path)
    original_df = spark.sql("VALUES (1, 'x'), (2, 'y') t(a, b)")
    assert tables.write_table(original_df, table, table_format) == 2
    assert (
        tables.write_table(spark.sql("SELECT 'z' AS c, 3 AS a"), table, table_format)
        == 1
    )
    result_df = tables.read_table(spark, table, table_format)
    assert (result_df.columns, collect_sorted_tuples(result_df)) == (
        ["a", "b", "c"],
        [(3, None, "z")],
    )


def test_native_readers_never_combine_table_versions(spark, tmp_path):
    for table in (str(tmp_path), "twice", "twice", str(tmp_path)):
        tables.write_table(spark.range(5), table)
    assert spark.newSession().sql("SELECT count(*) FROM twice").first()[0] == 5
    assert spark.read.parquet(tables.current_version(spark, str(tmp_path))).count() == 5
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(str(tmp_path))


@pytest.mark.parametrize("made_elsewhere", [False, True])
def test_overwrite_is_atomic_for_concurrent_readers(spark, made_elsewhere):
    table = f"live_{made_elsewhere}"
    original_df = spark.range(30)
    (
        original_df.write.saveAsTable(table)
        if made_elsewhere
        else tables.write_table(original_df, table)
    )
    snapshot_df = spark.table(table)
    observed_counts = set()
    with ThreadPoolExecutor() as pool:
        write_future = pool.submit(
            tables.write_table, spark.range(500).selectExpr("id", "1 new"), table
        )
        while not write_future.done():
            observed_counts.add(spark.newSession().table(table).count())
    assert (
        write_future.result() == 500
        and observed_counts <= {30, 500}
        and snapshot_df.count() == 30
    )
    assert collect_sorted_tuples(spark.table(table).groupBy("new").count()) == [
        (1, 500)
    ]


def test_overwrite_rejects_partitioned_table(spark):
    spark.range(2).selectExpr("id", "id AS part").write.saveAsTable(
        "parted", partitionBy="part"
    )
    with pytest.raises(ValueError, match="without partitions"):
        tables.write_table(spark.range(9), "parted")
    assert spark.table("parted").count() == 2


@pytest.mark.parametrize("in_catalog", [False, True])
def test_failed_write_preserves_existing_rows(spark, tmp_path, in_catalog):
    table = "failing" if in_catalog else str(tmp_path)
    tables.write_table(spark.range(2), table)
    with pytest.raises(Exception, match="made up"):
        tables.write_table(
            spark.range(9).filter("assert_true(id < 8, 'made up') IS NULL"), table
        )
    assert collect_sorted_tuples(tables.read_table(spark, table)) == [(0,), (1,)]
    tables.write_table(tables.read_table(spark, table).filter("id > 0"), table)
    assert collect_sorted_tuples(tables.read_table(spark, table)) == [(1,)]


def test_writes_empty_table(spark, tmp_path):
    assert tables.write_table(spark.range(0), str(tmp_path)) == 0
    assert tables.read_table(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("name", ["letter.txt", "sub/letter.txt"])
def test_overwrite_rejects_non_table_directory(spark, tmp_path, name):
    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).write_text("keep me")
    with pytest.raises(FileExistsError):
        tables.write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / name).read_text() == "keep me"


def test_select_source_prunes_partitions(spark, tmp_path):
    spark.sql("VALUES (1, 'A'), (2, 'B') t(n, source)").write.parquet(
        str(tmp_path / "t"), partitionBy="source"
    )
    filtered_df = tables.select_source(
        tables.read_table(spark, str(tmp_path / "t")), "B"
    )
    assert collect_sorted_tuples(filtered_df) == [(2, "B")]
    assert (
        "PartitionFilters: [isnotnull(source"
        in filtered_df._jdf.queryExecution().toString()
    )


def test_truth_table_casts_fields_to_strings(spark):
    truth_df = tables.truth_table(
        spark, [{"loadConfirmationNumber": 7, "carrier_fax": None}]
    )
    assert [dtype for _, dtype in truth_df.dtypes] == ["bigint"] + ["string"] * 41
    assert collect_sorted_tuples(
        truth_df, "truth_id", "loadconfirmationnumber", "carrier_fax"
    ) == [(1, "7", None)]
    with pytest.raises(ValueError, match="unknown fields"):
        tables.truth_table(spark, [{"carier_fax": ""}])


def test_checkpoints_use_configured_directory(spark, tmp_path, configured):
    allow_core_confs = configured(
        {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    )
    with allow_core_confs, configured({"spark.checkpoint.dir": str(tmp_path)}):
        assert workspace.materialize(spark.range(5)).count() == 5
        assert str(tmp_path) in workspace.run_folder(spark, "job")
    assert list(tmp_path.glob("*/rdd-*/part-*"))


def test_cluster_requires_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
