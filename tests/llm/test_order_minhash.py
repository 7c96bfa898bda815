"""Tests for near-duplicate detection against brute-force pairwise alignment."""

import random
from itertools import combinations

import numpy as np
import pytest

from orderloom.llm import alignment, order_minhash
from orderloom.llm.order_minhash import (
    SketchSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.helpers import (
    assert_same_rows,
    find_connected_components,
    collect_sorted_rows,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, make_random_text


def longest_common_subsequence(left: list, right: list) -> int:
    dp_row = np.zeros(len(right) + 1, int)
    right_array = np.array(right)
    for element in left:
        dp_row[1:] = np.maximum.accumulate(
            np.maximum(dp_row[1:], dp_row[:-1] + (right_array == element))
        )
    return int(dp_row[-1])


def similarity(left: str, right: str) -> float:
    a, b = (
        [hash(shingle) for shingle in zip(*(t.split()[i:] for i in range(5)))]
        for t in (left, right)
    )
    matches = longest_common_subsequence(a, b) if set(a) & set(b) else 0
    return matches / (len(a) + len(b) - matches)


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"new{seed}x{i}"] * rng.randint(0, 1)
    return " ".join(words)


def build_sketch(text: str, num_hashes: int) -> np.ndarray:
    labelled_shingles = alignment.with_occurrence_labels(
        alignment.hash_shingles(text.encode(), 5)
    )
    return alignment.order_sketch(
        labelled_shingles, alignment.make_hash_multipliers(num_hashes), 4
    )


@pytest.fixture(scope="module")
def families() -> tuple[list[tuple], list[tuple]]:
    """Return texts on both sides of the similarity threshold and their brute-force classes."""
    texts = [
        apply_random_edits(make_random_text(n % 4, 150), n % 7, n) for n in range(80)
    ]
    texts += [
        f"{make_random_text(9, 100)} {make_random_text(100 + n, 5 + n)}"
        for n in range(25)
    ]
    pairs = combinations(range(len(texts)), 2)
    edges = [(a, b) for a, b in pairs if similarity(texts[a], texts[b]) >= 0.8]
    classes = find_connected_components(range(len(texts)), edges)
    assert 10 < len(classes) < 70
    return list(enumerate(texts)), [
        (n, min(c), len(c), n == min(c)) for c in classes for n in c
    ]


def test_banded_alignment_is_exact_within_band():
    rng = random.Random(3)
    for size, alphabet_size in [(0, 2), (40, 2), (1500, 3), (1500, 1000)]:
        left = rng.choices(range(alphabet_size), k=size)
        right = [x for x in left[30:] if rng.random() < 0.9] + left[:50]
        lcs_length = longest_common_subsequence(left, right)
        assert (
            alignment.count_banded_matches(
                left, right, size + len(right) - 2 * lcs_length
            )
            == lcs_length
        )
        assert alignment.count_banded_matches(left, right, 0) <= lcs_length


def test_sketch_collision_rate_reflects_similarity_and_order():
    text = make_random_text(1, 2000)
    other_text = make_random_text(2, 2000)
    edited_text = apply_random_edits(text, 70, 1)
    collision_rate = (
        build_sketch(text, 2000) == build_sketch(edited_text, 2000)
    ).mean()
    assert collision_rate == pytest.approx(similarity(text, edited_text) ** 4, abs=0.05)
    swapped_collisions = build_sketch(f"{text} {other_text}", 2000) == build_sketch(
        f"{other_text} {text}", 2000
    )
    assert swapped_collisions.mean() == pytest.approx(1 / 8, abs=0.05)


def test_classes_match_brute_force(spark, families):
    rows, expected = families
    assert_same_rows(near_duplicate_classes(documents(spark, rows)), expected)


def test_small_blocks_match_brute_force_without_diagonal_tiles(
    spark, families, monkeypatch
):
    diagonal_tiles = order_minhash.diagonal_tiles
    monkeypatch.setattr(
        order_minhash, "diagonal_tiles", lambda *args: diagonal_tiles(*args).limit(0)
    )
    rows, expected = families
    classes_df = near_duplicate_classes(
        documents(spark, rows), SketchSettings(block_size=3)
    )
    assert_same_rows(classes_df, expected)


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    texts = [
        f"{make_random_text(9, 100)} n{n} {make_random_text(100 + n, 18 if n % 2 else 60)}"
        for n in range(600)
    ]
    texts += [f"{texts[n]} and more" for n in range(3)]
    diagonal_tiles = order_minhash.diagonal_tiles
    open_tiles = order_minhash.open_tiles
    max_bucket_counts = []

    def spy_open_tiles(*args):
        max_bucket_counts.append(
            open_tiles(*args).groupBy("bucket").count().agg({"count": "max"}).first()[0]
        )
        return open_tiles(*args)

    monkeypatch.setattr(
        order_minhash, "diagonal_tiles", lambda *args: diagonal_tiles(*args).limit(0)
    )
    monkeypatch.setattr(order_minhash, "open_tiles", spy_open_tiles)
    docs_df = documents(spark, enumerate(texts))
    dropped_df = near_duplicate_classes(docs_df, SketchSettings(block_size=16)).filter(
        "NOT kept"
    )
    assert collect_sorted_rows(dropped_df.select("doc_id", "class_id")) == [
        (600, 0),
        (601, 1),
        (602, 2),
    ]
    # Upper bound: one tile per short text, plus all 20 blocks for each of the 6 near-duplicates.
    assert max_bucket_counts[0] <= 300 + 6 * 20


def test_keeps_one_document_per_class_for_edge_case_rows(spark):
    long_text = EDGE_CASE_DOCUMENTS[-1][1]
    halves = (make_random_text(1, 300), make_random_text(2, 300))
    extra_rows = [
        (7, apply_random_edits(long_text, 500, 1)),
        (8, " ".join(halves)),
        (9, " ".join(halves[::-1])),
    ]
    docs_df = documents(
        spark, [*EDGE_CASE_DOCUMENTS, *extra_rows, (10, "ANOTHER text\nunder that id")]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df.select("doc_id")) == list(
        zip([None, -(2**63), 1, 4, 4, 8, 9])
    )


def test_handles_empty_input(spark):
    assert near_duplicate_classes(documents(spark, [])).count() == 0
