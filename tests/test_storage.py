"""Tests for scratch directories and partitioned tables."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderloom.functions.clock import month_of
from orderloom.sources.partitioned import (
    PartitionLayout,
    PartitionedTable,
    build_hash_layout,
)
from orderloom.sources.scratch import Scratch, get_checkpoint_dir, stage
from tests.helpers import list_data_files, make_df

SCHEMA = {"key": "string", "day": "date", "value": "int"}
ROWS = [("a", "2020-01-05", 1), ("b", "2020-02-05", 2), ("c", "2020-02-25", 3)]


@pytest.fixture
def table(spark, tmp_path):
    monthly_table = PartitionedTable(
        spark, str(tmp_path), SCHEMA, PartitionLayout("month", "day", month_of)
    )
    monthly_table.append(make_df(spark, SCHEMA, ROWS))
    return monthly_table


def read_sorted_rows(table: PartitionedTable) -> list[tuple]:
    return sorted((row.key, row.month, row.value) for row in table.read().collect())


def test_stage_writes_to_configured_checkpoint_dir(spark):
    first_file, *_ = stage(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in first_file


def test_scratch_context_removes_only_its_own_directory(spark):
    staged_df = stage(spark.range(3))
    with Scratch(spark) as scratch:
        scratch.stage(spark.range(3))
    assert not Path(scratch.folder).exists()
    assert staged_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_files_follow_layout_sort_order_after_append_and_upsert(spark, tmp_path):
    layout = PartitionLayout("month", "day", month_of, sort_by=("value",))
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, layout)
    df = spark.range(500).selectExpr(
        "STRING(id) key", "DATE '2020-01-01' day", "HASH(id) value"
    )
    for write in (table.append, lambda updates_df: table.upsert(updates_df, ["key"])):
        write(df)
        (path,) = list_data_files(tmp_path)
        values = pq.read_table(path)["value"].to_pylist()
        assert len(values) == 500 and values == sorted(values)


def test_replace_partitions_leaves_other_partitions_untouched(spark, table):
    january_files = list_data_files(f"{table.path}/month=2020-01")
    table.replace_partitions(make_df(spark, SCHEMA, [("d", "2020-02-01", 4)]))
    assert read_sorted_rows(table) == [("a", "2020-01", 1), ("d", "2020-02", 4)]
    assert list_data_files(f"{table.path}/month=2020-01") == january_files


def test_upsert_can_move_last_row_out_of_partition(spark, table):
    table.upsert(
        make_df(spark, SCHEMA, [("a", "2020-03-01", 9)]), ["key"], may_move=True
    )
    assert read_sorted_rows(table) == [
        ("a", "2020-03", 9),
        ("b", "2020-02", 2),
        ("c", "2020-02", 3),
    ]
    assert spark.read.parquet(table.path).count() == 3


def test_insert_missing_preserves_existing_rows_and_files(spark, table):
    files_before = list_data_files(table.path)
    for _ in range(2):
        rows = [("b", "2020-02-05", 9), ("d", "2020-02-06", 4)]
        table.insert_missing(make_df(spark, SCHEMA, rows), ["key"])
    assert [value for *_, value in read_sorted_rows(table)] == [1, 2, 3, 4]
    assert list_data_files(table.path) > files_before


def test_interrupted_rewrite_loses_no_rows(spark, table, monkeypatch):
    def truncate_and_fail(self, _df):
        self._write_empty_partition("2020-02")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_overwrite_partitions", truncate_and_fail)
        table.upsert(make_df(spark, SCHEMA, [("b", "2020-02-05", 9)]), ["key"])
    assert [value for *_, value in read_sorted_rows(table)] == [1, 9, 3]

    table.upsert(make_df(spark, SCHEMA, [("d", "2020-02-07", 4)]), ["key"])
    assert [value for *_, value in read_sorted_rows(table)] == [1, 9, 3, 4]
    assert spark.read.parquet(table.path).count() == 4


def test_rewrite_staging_failure_leaves_table_unchanged(table):
    rows_before = read_sorted_rows(table)
    with pytest.raises(Exception, match="stopped"):
        table.rewrite(
            ["2020-02"], table.read().filter(F.raise_error("stopped").isNull())
        )
    assert read_sorted_rows(table) == rows_before


def test_compaction_merges_only_fragmented_partitions(spark, table):
    table.append(make_df(spark, SCHEMA, [("d", "2020-02-07", 4)]))
    rows_before = read_sorted_rows(table)
    assert table.compact() == ["2020-02"]
    assert len(list_data_files(table.path)) == 2
    assert read_sorted_rows(table) == rows_before
    assert table.compact() == []


def test_mismatched_partition_layout_is_rejected(spark, table):
    mismatched_table = PartitionedTable(
        spark, table.path, SCHEMA, PartitionLayout("initial", "key", F.upper)
    )
    with pytest.raises(ValueError, match="not partitioned by initial"):
        mismatched_table.append(make_df(spark, SCHEMA, ROWS))
    with pytest.raises(ValueError, match="not partitioned by initial"):
        mismatched_table.read()


def test_large_partition_is_split_into_files_by_key_range(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, build_hash_layout("key", 1))
    key_expr = "IF(id % 3 = 0, 'hot', STRING(id)) AS key"
    table.append(
        spark.range(9000).selectExpr(
            key_expr, "DATE '2020-01-01' AS day", "INT(id) AS value"
        )
    )
    keys_per_file = [
        pq.read_table(path)["key"].to_pylist() for path in list_data_files(tmp_path)
    ]
    assert len(keys_per_file) == 8
    assert sum(min(keys) <= "4001" <= max(keys) for keys in keys_per_file) == 1
    assert sum("hot" in keys for keys in keys_per_file) >= 3
