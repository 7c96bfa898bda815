"""Tests for length bucket boundaries (checked against brute force) and the resulting batches."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm.documents import with_copy_numbers
from orderloom.llm.length_buckets import batch_by_length, optimal_bounds
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents


@pytest.mark.parametrize("buckets", [1, 2, 4, 12, 20])
def test_optimal_bounds_minimize_padding(buckets):
    rng = np.random.default_rng(buckets)
    for _ in range(20):
        lengths = np.sort(rng.choice(np.arange(1, 60), 12, replace=False))
        counts = rng.integers(1, 4, 12) ** 4
        inner_bounds = combinations(lengths[:-1], min(buckets, 12) - 1)
        candidates = [
            optimal_bounds(lengths, counts, buckets),
            *([*b, lengths[-1]] for b in inner_bounds),
        ]
        padded_totals = [
            np.array(b)[np.searchsorted(b, lengths)] @ counts for b in candidates
        ]
        assert padded_totals[0] == min(padded_totals) and len(candidates[0]) <= buckets


def test_batches_each_token_once_within_budget_including_edge_cases(spark):
    rng = random.Random(7)
    rows = EDGE_CASE_DOCUMENTS + [
        (10 + n, "x" * rng.randint(1, 700)) for n in range(300)
    ]
    batched_df = batch_by_length(
        documents(spark, rows), F.length("text"), 500, 2000, buckets=4
    )
    batched_pdf = batched_df.toPandas()
    expected = [
        (doc_id, start, min(500, len(text) - start))
        for doc_id, text, *_ in rows
        for start in range(0, len(text or ""), 500)
    ]
    actual = collect_sorted_rows(batched_df.select("doc_id", "token_start", "n_tokens"))
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert (
        batched_pdf.n_tokens <= batched_pdf.padded_length
    ).all() and batched_pdf.bucket.nunique() == 4

    batches = dict(list(batched_pdf.groupby("batch_id")))
    assert list(batches) == list(range(len(batches)))
    last_batch_ids = set(batched_pdf.groupby("bucket").batch_id.max())
    for batch_id, batch in batches.items():
        (length,) = set(batch.padded_length)
        assert (
            sorted(batch.slot) == list(range(len(batch)))
            and len(batch) * length <= 2000
        )
        assert (len(batch) + 1) * length > 2000 or batch_id in last_batch_ids


def test_empty_input_produces_no_batches(spark):
    assert batch_by_length(documents(spark, []), F.length("text")).count() == 0


def test_copy_numbers_are_contiguous_across_chunks(spark):
    numbered_df = with_copy_numbers(
        spark.range(1).select(F.lit(25_000).alias("copies"))
    )
    assert collect_sorted_rows(numbered_df.select("copy")) == list(zip(range(25_000)))
