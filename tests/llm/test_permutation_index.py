"""Tests for the permutation index's distance metric and recall against brute-force search."""

import numpy as np
import pytest

from orderloom.llm.permutation_index import (
    IndexSettings,
    InvertedFiles,
    PermutationIndex,
)
from orderloom.llm.vectors import normalize_rows
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_VECTORS, make_embeddings


def test_inverted_files_compute_footrule_distance():
    rng = np.random.default_rng(11)
    rankings = np.array([rng.permutation(30) for _ in range(50)])
    positions = np.minimum(rankings.argsort(axis=1), 8)
    expected = np.abs(positions[:10, None] - positions).sum(axis=2)
    assert (
        InvertedFiles(rankings[:, :8], 30).footrule(rankings[:10, :8]) == expected
    ).all()


@pytest.mark.parametrize("shape", ["sphere", "any length", "a crowd of near copies"])
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(12)
    vectors = normalize_rows(rng.normal(size=(8000, 64)))
    if shape == "any length":
        vectors *= rng.lognormal(0, 0.5, (8000, 1))
    if shape == "a crowd of near copies":
        vectors[::3] = normalize_rows(vectors[1] + 0.1 * vectors[::3])
    vectors = vectors.astype(np.float32).astype(float)
    vectors_df = make_embeddings(spark, enumerate(vectors.tolist()))
    result_pdf = (
        PermutationIndex.build(vectors_df)
        .search(vectors_df.where("vec_id % 40 = 0"), 20)
        .toPandas()
    )

    dot_products = vectors[::40] @ vectors.T
    dot_products[range(200), range(0, 8000, 40)] = -np.inf
    assert result_pdf.score.to_numpy() == pytest.approx(
        dot_products[result_pdf.query_id // 40, result_pdf.vec_id]
    )
    scores_by_rank = result_pdf.pivot(
        index="query_id", columns="rank", values="score"
    ).to_numpy()
    assert scores_by_rank.shape == (200, 20) and (np.diff(scores_by_rank) <= 0).all()
    assert (scores_by_rank >= np.sort(dot_products)[:, [-20]] - 1e-12).mean() >= 0.95


def test_search_handles_ties_edge_case_rows_and_few_candidates(spark):
    ones = [1.0] * 16
    valid_rows = [(5, ones), (5, ones), (3, ones), (4, ones), (6, [-2.0] * 16)]
    vectors_df = make_embeddings(spark, EDGE_CASE_VECTORS + valid_rows)
    result = collect_sorted_rows(
        PermutationIndex.build(vectors_df, IndexSettings(shard_rows=2)).search(
            vectors_df, 20
        )
    )
    assert [row[0] for row in result] == [3, 3, 3, 4, 4, 4, 5, 5, 5, 6, 6, 6]
    assert result[6:9] == [(5, 1, 3, 16.0), (5, 2, 4, 16.0), (5, 3, 6, -32.0)]


def test_returns_smallest_ids_when_duplicates_exceed_candidate_limit(spark):
    vectors_df = make_embeddings(spark, [(n, [1.0, 2.0]) for n in range(600)])
    result_df = PermutationIndex.build(vectors_df).search(
        vectors_df.where("vec_id = 1"), 3
    )
    assert collect_sorted_rows(result_df.select("rank", "vec_id")) == [
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_handles_empty_input(spark):
    empty_df = make_embeddings(spark, [])
    assert PermutationIndex.build(empty_df).search(empty_df, 5).count() == 0
