"""Tests for shard balancing, slot assignment and group co-location."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderloom.llm.sharding import assign_shards, write_shards
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, make_random_text


def assign_document_shards(docs_df, num_shards: int):
    return assign_shards(
        docs_df, num_shards, F.length("text"), F.col("text"), F.col("doc_id")
    )


@pytest.mark.parametrize(
    "hot_ids", [range(5000, 6000), [7] * 1000], ids=["copies", "one row"]
)
def test_shards_are_balanced_and_only_hot_group_is_split(spark, hot_ids):
    rng = random.Random(6)
    texts = [f"{n} {make_random_text(n, rng.randint(1, 20))}" for n in range(1000)]
    rows = [
        *enumerate([*texts, *texts[:300], "x" * 600]),
        *((n, "hot " * 15) for n in hot_ids),
    ]
    sharded_df = assign_document_shards(documents(spark, rows), 8)
    result_pdf = sharded_df.select(
        "record.doc_id", "record.text", "shard", "slot"
    ).toPandas()
    assert sorted(zip(result_pdf.doc_id, result_pdf.text)) == sorted(rows)

    shard_sizes = result_pdf.text.str.len().groupby(result_pdf.shard).sum()
    assert list(shard_sizes.index) == list(range(8))
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= 600
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in result_pdf.groupby("shard").slot
    )
    shards_per_text = result_pdf.groupby("text").shard.nunique()
    assert list(shards_per_text[shards_per_text > 1].index) == ["hot " * 15]


def test_assignment_is_independent_of_input_partitioning(spark):
    docs_df = documents(spark, [(n, make_random_text(n % 400, 10)) for n in range(600)])
    baseline_df, repartitioned_df = (
        assign_document_shards(df, 5) for df in (docs_df, docs_df.repartition(7))
    )
    assert_same_rows(
        *[
            df.select("record.doc_id", "shard", "slot")
            for df in (baseline_df, repartitioned_df)
        ]
    )


def test_edge_case_rows_round_trip_with_more_shards_than_rows(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    write_shards(assign_document_shards(docs_df, 16), f"{tmp_path}/shards")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/shards").select("record.*"), docs_df
    )
    for shard_dir in tmp_path.glob("shards/shard=*"):
        slots_per_file = [
            pq.read_table(path)["slot"].to_pylist()
            for path in sorted(shard_dir.glob("part-*"))
        ]
        assert sum(slots_per_file, []) == list(range(sum(map(len, slots_per_file))))


def test_handles_single_shard_and_empty_input(spark):
    single_shard_df = assign_document_shards(
        documents(spark, EDGE_CASE_DOCUMENTS[:2]), 1
    )
    assert collect_sorted_rows(single_shard_df.select("shard", "slot")) == [
        (0, 0),
        (0, 1),
    ]
    assert assign_document_shards(documents(spark, []), 4).count() == 0
