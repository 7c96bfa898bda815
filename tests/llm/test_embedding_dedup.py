"""Tests for near-duplicate vector detection against brute-force pairwise cosine similarity."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm import embedding_dedup
from orderloom.llm.binary_codes import Codebook, cheapest_banding
from orderloom.llm.embedding_dedup import LinkSettings, link_near_vectors
from orderloom.llm.vectors import normalize_rows
from tests.helpers import assert_same_rows, find_connected_components
from tests.llm.corpus import EDGE_CASE_VECTORS, make_embeddings


def test_similarity_estimates_are_unbiased_and_within_error_bounds():
    unit_vectors = normalize_rows(np.random.default_rng(9).normal(size=(2, 48)) + 1)
    errors, margins = [], []
    for seed in range(300):
        codebook = Codebook(48, seed)
        codes, factors = codebook.encode(unit_vectors[:1])
        errors.append(
            codebook.estimate(codes, factors, unit_vectors[1:]).item()
            - unit_vectors[0] @ unit_vectors[1]
        )
        margins.append(codebook.margin(factors, 4).item())
    assert abs(np.mean(errors)) < 3 * np.std(errors) / np.sqrt(len(errors))
    assert (np.abs(errors) < margins).all() and max(margins) < 0.25


def test_cost_per_vector_is_sublinear_in_group_size():
    def estimate_cost(scan_cost: float) -> float:
        num_bits, num_tables = cheapest_banding(scan_cost, 0.93, 1e-5)
        return num_tables * (1 + scan_cost / 2**num_bits)

    assert cheapest_banding(1, 0.93, 1e-5) == (0, 1)
    assert estimate_cost(1e6) < 10 * estimate_cost(1e3)


@pytest.mark.parametrize(
    "settings",
    [LinkSettings(), LinkSettings(posting_cost=2, block_rows=25)],
    ids=["whole", "banded"],
)
def test_links_and_components_match_brute_force(spark, settings):
    rng = np.random.default_rng(10)
    centroids = rng.normal(size=(12, 16))[[0] * 100 + [n % 12 for n in range(200)]]
    vectors = (centroids + rng.normal(0, 0.28, centroids.shape)).astype(np.float32)
    vectors[280:] = vectors[:20]
    labels = np.arange(300) % 2
    unit_vectors = normalize_rows(vectors.astype(float))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(300, dtype=bool)
    )
    components = find_connected_components(range(300), np.argwhere(adjacency).tolist())
    assert 20 < len(components) < 200
    embeddings_df = make_embeddings(
        spark, zip(range(300), vectors.tolist(), labels.tolist())
    )
    assert_same_rows(
        link_near_vectors(embeddings_df, F.col("label"), settings),
        [(n, adjacency[n].sum(), min(c), n == min(c)) for c in components for n in c],
    )


def test_dense_cluster_links_are_exact_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(13)
    # A dense cluster, noisier points around the same centroid, and a second cluster.
    noise_scale = np.repeat([0.05, 0.4, 0.05], [540, 25, 25])[:, None]
    centroids = rng.normal(size=(2, 16))[[0] * 565 + [1] * 25]
    vectors = (centroids + noise_scale * rng.normal(size=centroids.shape)).astype(
        np.float32
    )
    vectors = np.vstack([vectors, vectors[:10]])
    unit_vectors = normalize_rows(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & ~np.eye(600, dtype=bool)
    assert 0.1 < adjacency[:540, 540:565].mean() < 0.9
    components = find_connected_components(
        range(600), np.argwhere(np.triu(adjacency)).tolist()
    )
    original_open_tiles = embedding_dedup.open_tiles
    tile_row_counts = []

    def spy_open_tiles(*args):
        tile_row_counts.append(original_open_tiles(*args).count())
        return original_open_tiles(*args)

    monkeypatch.setattr(embedding_dedup, "open_tiles", spy_open_tiles)
    embeddings_df = make_embeddings(spark, enumerate(vectors.tolist()))
    assert_same_rows(
        link_near_vectors(embeddings_df, F.lit("all"), LinkSettings(block_rows=50)),
        [(n, adjacency[n].sum(), min(c), n == min(c)) for c in components for n in c],
    )
    # Each dense-cluster vector goes to one tile; only the other 50 are compared with all 12 blocks.
    assert tile_row_counts[0] <= 540 + 50 * 12


def test_handles_edge_case_rows_and_empty_input(spark):
    ones = [1.0] * 16
    valid_rows = [
        (1, ones, 0),
        (1, ones, 0),
        (2, [3e38] * 16, 0),
        (3, ones, None),
        (4, ones, None),
    ]
    result_df = link_near_vectors(
        make_embeddings(spark, EDGE_CASE_VECTORS + valid_rows), F.col("label")
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id, *_ in EDGE_CASE_VECTORS + valid_rows[3:]
    ]
    assert_same_rows(
        result_df, [*singletons, (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False)]
    )
    assert link_near_vectors(make_embeddings(spark, []), F.col("label")).count() == 0
