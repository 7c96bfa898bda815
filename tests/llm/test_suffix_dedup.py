"""Tests for repeated passage removal against brute-force sliding window counts."""

import hashlib
import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from orderloom.llm import queries
from orderloom.llm.suffix_dedup import remove_repeated_spans, drop_repeated_passages
from orderloom.llm.suffix_sort import multikey_quicksort, sample_suffixes
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, make_random_text


def brute_force_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return the ID, byte size, removed span count and remaining bytes for each row."""
    texts = [(text or "").encode() for _, text, *_ in rows]
    window_counts = Counter(
        t[pos : pos + length] for t in texts for pos in range(len(t) - length + 1)
    )
    results = []
    for (doc_id, *_), text in zip(rows, texts):
        removed = np.zeros(len(text), bool)
        for pos in range(len(text) - length + 1):
            if window_counts[text[pos : pos + length]] > 1:
                removed[pos : pos + length] = True
        num_spans = sum(is_removed for is_removed, _ in groupby(removed.tolist()))
        results.append(
            (
                doc_id,
                len(text),
                num_spans,
                np.frombuffer(text, "u1")[~removed].tobytes(),
            )
        )
    return results


def brute_force_passages(rows: list[tuple], length: int) -> list[list[tuple]]:
    """Return the merged byte spans covered by repeated word n-grams for each row."""
    doc_matches = [
        list(re.finditer(rb"\S+", (text or "").encode())) for _, text, *_ in rows
    ]
    doc_words = [tuple(match[0] for match in matches) for matches in doc_matches]
    ngram_counts = Counter(
        w[pos : pos + length] for w in doc_words for pos in range(len(w) - length + 1)
    )
    results = []
    for matches, words in zip(doc_matches, doc_words):
        covered = np.zeros(len(words), bool)
        for pos in range(len(words) - length + 1):
            if ngram_counts[words[pos : pos + length]] > 1:
                covered[pos : pos + length] = True
        runs = [
            list(run)
            for is_covered, run in groupby(range(len(words)), covered.item)
            if is_covered
        ]
        results.append(
            [(matches[run[0]].start(), matches[run[-1]].end()) for run in runs]
        )
    return results


def summarize_dedup(deduped_df):
    return deduped_df.selectExpr("doc_id", "n_bytes", "SIZE(spans)", "kept")


def test_multikey_quicksort_sorts_rows_with_many_ties():
    tokens = np.random.default_rng(1).integers(0, 3, (500, 5))
    assert tokens[multikey_quicksort(tokens)].tolist() == sorted(tokens.tolist())


@pytest.mark.parametrize("length", [16, 17, 400])
def test_each_window_belongs_to_exactly_one_chunk(length):
    text = (make_random_text(1, 50_000) + "a" * 900).encode()
    chunks = list(sample_suffixes(text, length))
    window_starts = [
        pos for start, _, end in chunks for pos in range(start, end - length + 1)
    ]
    assert window_starts == list(range(len(text) - length + 1))
    assert len(chunks) < 6 * len(text) / length


@pytest.mark.parametrize("bucket_bytes", [12 << 20, 3000], ids=["roomy", "crowded"])
def test_varied_repeat_patterns_match_brute_force(spark, bucket_bytes):
    rng = random.Random(2)

    def make_noise(max_length: int) -> str:
        return "".join(rng.choices("a\0", k=rng.randint(0, max_length)))

    texts = [make_noise(120) for _ in range(60)]
    texts += [make_noise(9) + "a hot passage" + make_noise(9) for _ in range(200)]
    texts += ["ab" * 9, "ab" * 10, "x" * 18, "y" * 19, "é" * 500]
    rows = list(enumerate(texts))
    deduped_df = remove_repeated_spans(
        documents(spark, rows), 18, bucket_bytes=bucket_bytes
    )
    assert_same_rows(summarize_dedup(deduped_df), brute_force_dedup(rows, 18))


def test_detects_duplicate_windows_across_bucket_boundaries(spark):
    rows = [(0, "0123456789abcdef"), (1, "a different text"), (2, "0123456789abcdef")]
    deduped_df = remove_repeated_spans(documents(spark, rows), 16, bucket_bytes=16)
    assert collect_sorted_rows(deduped_df.select("doc_id", "kept")) == [
        (0, b""),
        (1, b"a different text"),
        (2, b""),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    assert_same_rows(
        summarize_dedup(
            remove_repeated_spans(documents(spark, EDGE_CASE_DOCUMENTS), 20)
        ),
        brute_force_dedup(EDGE_CASE_DOCUMENTS, 20),
    )
    assert remove_repeated_spans(documents(spark, [])).count() == 0


def test_passage_removal_preserves_columns_and_utf8_boundaries(spark):
    passage = " one two three four five "
    slogan = "_a_long_slogan_in_one_word_"
    texts = [
        f"xé{passage}é",
        f"yĩ{passage}è",
        passage,
        f"1{slogan}",
        f"2{slogan}",
        None,
        "",
    ]
    docs_df = documents(spark, enumerate(texts))
    deduped_df = drop_repeated_passages(docs_df, 20, min_words=4)
    assert deduped_df.columns == docs_df.columns
    expected = {0: "x", 1: "y", 3: texts[3], 4: texts[4], 5: None, 6: ""}
    assert dict(collect_sorted_rows(deduped_df.select("doc_id", "text"))) == expected


@pytest.mark.parametrize("bucket_bytes", [12 << 20, 3000], ids=["roomy", "crowded"])
def test_passage_detection_matches_brute_force_without_affecting_removal(
    spark, bucket_bytes
):
    rng = random.Random(3)

    def make_noise(max_words: int) -> str:
        words = rng.choices(["a", "é", "b\0", "c\xa0d"], k=rng.randint(0, max_words))
        return "".join(
            word + rng.choice([" ", "\t", "\r\n", "\x0b\x0c"]) for word in words
        )

    texts = [make_noise(30) for _ in range(40)]
    texts += [
        f"{make_noise(3)}one very hot passage again {make_noise(3)}" for _ in range(100)
    ]
    texts += ["x " * 5, "y " * 6, "just four words here", "just four words here"]
    rows = [*enumerate(texts, 10), *EDGE_CASE_DOCUMENTS]
    deduped_df = remove_repeated_spans(
        documents(spark, rows), 40, bucket_bytes=bucket_bytes, passage_words=5
    )
    actual = Counter(
        (row.doc_id, *map(tuple, row.passages)) for row in deduped_df.collect()
    )
    assert actual == Counter(
        (r[0], *spans) for r, spans in zip(rows, brute_force_passages(rows, 5))
    )
    assert_same_rows(summarize_dedup(deduped_df), brute_force_dedup(rows, 40))


def test_query_reports_passages_over_50_words_below_removal_threshold(spark, tmp_path):
    over_limit = " ".join(f"a{n}" for n in range(51))
    at_limit = " ".join(f"b{n}" for n in range(50))
    texts = [
        f"é {over_limit} one",
        f"{over_limit} two",
        f"three {at_limit}",
        f"{at_limit} four",
        None,
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.repeated_passages(spark, str(tmp_path))
    expected = [
        (0, 0, len(over_limit)),
        (1, 0, len(over_limit)),
        (2, 0, 0),
        (3, 0, 0),
        (4, 0, 0),
    ]
    assert_same_rows(
        result_df.select("doc_id", "n_removed", "n_passage_bytes"), expected
    )


def test_passage_detection_handles_empty_input_and_rejects_too_few_words(spark):
    assert remove_repeated_spans(documents(spark, []), passage_words=2).collect() == []
    with pytest.raises(ValueError, match="passage_words"):
        remove_repeated_spans(documents(spark, []), passage_words=1)


def test_query_matches_brute_force(spark, tiny_dir):
    rows = collect_sorted_rows(queries.read_table(spark, tiny_dir, "documents"))
    passage_totals = [
        sum(end - start for start, end in spans)
        for spans in brute_force_passages(rows, 51)
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            num_spans,
            hashlib.sha256(remaining).hexdigest(),
            passage_bytes,
        )
        for (doc_id, size, num_spans, remaining), passage_bytes in zip(
            brute_force_dedup(rows, 400), passage_totals
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, tiny_dir), expected)
