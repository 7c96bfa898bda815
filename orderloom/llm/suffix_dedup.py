"""Exact substring deduplication using a sparse suffix array sorted in buckets.

1. Reduce each text to the suffixes that start at its anchors (see ``suffix_sort``). A suffix
   whose anchor prefix (the ``lead`` column) is unique cannot be part of a repeat. Prefix hashes
   filter those out before any text is shuffled; a hash collision only retains an extra suffix.
2. Range-partition the remaining suffixes by their leading bytes, using sampled splitters.
3. Sort each bucket with multikey quicksort and compare adjacent suffixes byte for byte.
4. Compare the first and last suffixes of each bucket across partition boundaries.

A prefix that is too frequent for one bucket is *hot* (the ``crowded`` column). Its windows are
sorted individually, so a splitter can fall anywhere among them, even between identical ones.

Repeated word sequences are found the same way, after encoding each word as one token.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_64_intdigest

from orderloom.llm.documents import KEY_TYPE, WORD_PATTERN, document_key, text_bytes
from orderloom.llm.execution import map_rows, choose_partition_count, workspace
from orderloom.llm.suffix_sort import (
    TOKEN_BYTES,
    SuffixArray,
    anchor_prefix_bytes,
    sample_suffixes,
)
from orderloom.operators.frames import union_all, with_computed_once
from orderloom.operators.joins import lookup_join
from orderloom.sources.scratch import stage

Span = tuple[int, int]
TextEncoder = Callable[[bytes], bytes]

_SPAN_SCHEMA = f"key {KEY_TYPE}, start int, end int"
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_PIECE_CACHE_SIZE = 20_000
_SPLITTER_TOKENS = 2


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 400,
    min_words: int = 0,
    bucket_bytes: int = 12 << 20,
    passage_words: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also occurs
    elsewhere in the input, including in the same text or overlapping itself. All occurrences are
    removed. Spans are maximal runs, ``start`` inclusive and ``end`` exclusive; runs of fewer than
    ``min_words`` words are retained. Each task sorts about ``bucket_bytes`` of suffixes.

    A passage of many short words can be under ``min_bytes``. Setting ``passage_words`` runs a second
    search that adds ``passages``: the input byte spans of maximal word runs covered by repeated
    n-grams of that many words. Words are compared by 64-bit hash, ignoring the whitespace
    between them. These spans are only reported and do not affect ``kept``.

    Nothing is removed from null, empty or short texts. Each row is a separate text regardless of
    its ID, so duplicate rows count as repeats of each other. Texts of any length are searched in
    full, other columns are ignored, and empty input returns no rows.
    """
    if passage_words is not None and passage_words < 2:
        raise ValueError("passage_words must be at least 2")
    deduped_df = _remove_repeats(docs, min_bytes, min_words, bucket_bytes)
    columns = ["key.doc_id", F.length("text").cast("bigint").alias("n_bytes"), "cut.*"]
    if passage_words is None:
        return deduped_df.select(*columns)

    texts = docs.select(document_key().alias("key"), text_bytes().alias("text"))
    spans_df = _find_repeated_spans(
        texts, passage_words * TOKEN_BYTES, bucket_bytes, _word_tokens
    )
    joined_df = lookup_join(
        deduped_df, spans_df.withColumnRenamed("spans", "token_spans"), "key", "left"
    )
    locate_words_udf = F.udf(_locate_words, _SPANS_TYPE, useArrow=True)
    return joined_df.select(
        *columns, locate_words_udf("text", "token_spans").alias("passages")
    )


def drop_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 400,
    min_words: int = 0,
    bucket_bytes: int = 12 << 20,
) -> DataFrame:
    """Deduplicate document text as in ``remove_repeated_spans``, preserving all input columns.

    A character split by a span boundary is removed entirely. Documents reduced to whitespace are dropped.
    """
    deduped_df = _remove_repeats(
        docs, min_bytes, min_words, bucket_bytes, whole_characters=True
    )
    text = F.when(F.col("row.text").isNotNull(), F.col("cut.kept").cast("string"))
    retained_df = deduped_df.filter(
        (F.size("cut.spans") == 0) | text.rlike(WORD_PATTERN)
    )
    return retained_df.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _remove_repeats(
    docs: DataFrame,
    min_bytes: int,
    min_words: int,
    bucket_bytes: int,
    whole_characters: bool = False,
) -> DataFrame:
    if min_bytes < 2 * TOKEN_BYTES:
        raise ValueError(f"min_bytes must be at least {2 * TOKEN_BYTES}")

    @F.udf(f"spans {_SPANS_TYPE}, kept binary", useArrow=True)
    def remove_spans(
        text: bytes, matches: list[Span] | None
    ) -> tuple[list[Span], bytes]:
        spans = [
            s
            for s in _merge_spans(matches or [])
            if len(text[slice(*s)].split()) >= min_words
        ]
        offsets = [0, *(offset for span in spans for offset in span), len(text)]
        segments = [text[start:end] for start, end in zip(offsets[::2], offsets[1::2])]
        if whole_characters and spans:
            segments = [
                segment.decode(errors="ignore").encode() for segment in segments
            ]
        return spans, b"".join(segments)

    # Empty the text field inside ``row`` so the text is shuffled only once.
    row = F.struct("*").withField("text", F.substring("text", 1, 0))
    texts = docs.select(
        document_key().alias("key"), text_bytes().alias("text"), row.alias("row")
    )
    spans_df = _find_repeated_spans(texts.drop("row"), min_bytes, bucket_bytes)
    joined_df = lookup_join(texts, spans_df, "key", "left")
    return with_computed_once(joined_df, "cut", remove_spans("text", "spans"))


def _word_tokens(text: bytes) -> bytes:
    """Encode each word as one 64-bit hash token, discarding whitespace."""
    return b"".join(map(xxh3_64_digest, text.split()))


def _locate_words(text: bytes, token_spans: list[Span] | None) -> list[Span]:
    """Map token spans to byte spans in the original text, including only fully covered words."""
    if not token_spans:
        return []
    word_spans = _merge_spans(
        (-(-start // TOKEN_BYTES), end // TOKEN_BYTES) for start, end in token_spans
    )
    padded = np.frombuffer(b" " + text + b" ", np.uint8)
    is_whitespace = (padded == 0x20) | ((padded >= 0x09) & (padded <= 0x0D))
    starts, ends = (
        np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]).reshape(-1, 2).T
    )
    return [
        (int(starts[start_idx]), int(ends[end_idx - 1]))
        for start_idx, end_idx in word_spans
    ]


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, bucket_bytes: int, spell: TextEncoder = bytes
) -> DataFrame:
    """Return the possibly overlapping ``spans`` that cover repeats, for each ``key`` that has any.

    Offsets refer to the text as encoded by ``spell``.
    """
    spark = texts.sparkSession
    with workspace(spark, "suffixes") as scratch:
        count_prefixes = partial(_count_prefixes, min_bytes=min_bytes, spell=spell)
        prefixes_df = scratch.stage(
            map_rows(texts, count_prefixes, f"key {KEY_TYPE}, lead bigint, n int")
        )
        candidates_df = _find_repeated_prefixes(
            prefixes_df, crowd=bucket_bytes // (2 * min_bytes)
        )
        pieces_df = scratch.stage(
            map_rows(
                lookup_join(texts, candidates_df, "key"),
                partial(_extract_pieces, min_bytes=min_bytes, spell=spell),
                f"{_SPAN_SCHEMA}, piece binary, anchor int, crowded boolean",
            )
        )
        unsorted_df = pieces_df.filter("anchor IS NOT NULL")
        total_bytes = (
            unsorted_df.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 0
        )
        partitioned_df = unsorted_df.repartitionByRange(
            choose_partition_count(spark, total_bytes, bucket_bytes),
            *_range_partition_keys(min_bytes),
        )
        sort_bucket = partial(_sort_bucket, min_bytes=min_bytes)
        compared_df = scratch.stage(
            map_rows(partitioned_df, sort_bucket, f"{_SPAN_SCHEMA}, edge binary")
        )
        boundary_matches_df = (
            compared_df.filter("edge IS NOT NULL")
            .withColumn("alike", F.count("*").over(Window.partitionBy("edge")))
            .filter("alike > 1")
        )
        match_dfs = [
            compared_df.filter("edge IS NULL"),
            boundary_matches_df,
            pieces_df.filter("anchor IS NULL"),
        ]
        spans_df = union_all(
            df.selectExpr("key", "ARRAY(start, end) AS span") for df in match_dfs
        )
        return stage(spans_df.groupBy("key").agg(F.collect_set("span").alias("spans")))


def _find_repeated_prefixes(prefixes_df: DataFrame, crowd: int) -> DataFrame:
    """Return each text's repeated prefixes and the hot subset with over ``crowd`` total occurrences."""
    totals_df = (
        prefixes_df.groupBy("lead").agg(F.sum("n").alias("total")).filter("total > 1")
    )
    hot_prefix = F.when(F.col("total") > crowd, F.col("lead"))
    return (
        lookup_join(prefixes_df, totals_df, "lead")
        .groupBy("key")
        .agg(
            F.collect_set("lead").alias("recurring"),
            F.collect_set(hot_prefix).alias("crowded"),
        )
    )


def _range_partition_keys(min_bytes: int) -> list[Column]:
    """Build partition keys that colocate suffixes with the same prefix, unless the prefix is hot.

    A prefix is represented by its first tokens and its hash to keep the sampled splitters short.
    """
    is_hot = F.col("crowded")
    prefix = F.substring("piece", F.col("anchor") + 1, anchor_prefix_bytes(min_bytes))
    first_tokens = F.substring(prefix, 1, _SPLITTER_TOKENS * TOKEN_BYTES)
    return [
        F.when(is_hot, F.col("piece")).otherwise(first_tokens),
        F.when(is_hot, F.xxhash64("key", "start")).otherwise(F.xxhash64(prefix)),
    ]


def _pieces_with_prefixes(
    text: bytes, min_bytes: int
) -> Iterator[tuple[int, int, int, int]]:
    prefix_len = anchor_prefix_bytes(min_bytes)
    for start, anchor, end in sample_suffixes(text, min_bytes):
        yield xxh3_64_intdigest(
            text[anchor : anchor + prefix_len]
        ) >> 1, start, anchor, end


def _count_prefixes(
    texts: Iterator[tuple], min_bytes: int, spell: TextEncoder
) -> Iterator[tuple]:
    for key, text in texts:
        counts = Counter(
            piece[0] for piece in _pieces_with_prefixes(spell(text), min_bytes)
        )
        yield from ((key, prefix_hash, count) for prefix_hash, count in counts.items())


def _extract_pieces(
    texts: Iterator[tuple], min_bytes: int, spell: TextEncoder
) -> Iterator[tuple]:
    """Yield the pieces to sort. Duplicates of a recently emitted piece yield only their spans."""
    piece_cache: dict[bytes, tuple | None] = {}
    for key, text, repeated_hashes, hot_hashes in texts:
        text, repeated_hashes, hot_hashes, dup_spans = (
            spell(text),
            set(repeated_hashes),
            set(hot_hashes),
            [],
        )
        for prefix_hash, start, anchor, end in _pieces_with_prefixes(text, min_bytes):
            if prefix_hash not in repeated_hashes:
                continue
            piece = text[start:end]
            if piece in piece_cache:
                _append_span(dup_spans, start, end)
                if piece_cache[piece]:
                    yield *piece_cache[piece], None, None, None
                    piece_cache[piece] = None
                continue
            if len(piece_cache) == _PIECE_CACHE_SIZE:
                piece_cache.clear()
            piece_cache[piece] = (key, start, end)
            if prefix_hash in hot_hashes:
                for pos in range(start, end - min_bytes + 1):
                    yield key, pos, pos + min_bytes, text[
                        pos : pos + min_bytes
                    ], 0, True
            else:
                yield key, start, end, piece, anchor - start, False
        yield from ((key, start, end, None, None, None) for start, end in dup_spans)


def _sort_bucket(suffixes: Iterator[tuple], min_bytes: int) -> Iterator[tuple]:
    """Yield a bucket's repeated spans, then its first and last hot windows for boundary matching."""
    if not (columns := list(zip(*suffixes))):
        return
    keys, starts, ends, pieces, anchors, is_hot = columns
    suffix_array = SuffixArray(pieces, anchors)
    extent_before, extent_after = suffix_array.repeat_extents(min_bytes)
    for i in extent_after.nonzero()[0].tolist():
        anchor_pos = starts[i] + anchors[i]
        yield keys[i], anchor_pos - int(extent_before[i]), anchor_pos + int(
            extent_after[i]
        ), None
    hot_indices = [i for i in suffix_array.order.tolist() if is_hot[i]]
    for i in {*hot_indices[:1], *hot_indices[-1:]}:
        yield keys[i], starts[i], ends[i], pieces[i]


def _append_span(spans: list[Span], start: int, end: int) -> None:
    """Append a span that starts no earlier than the last, merging them if they overlap or touch."""
    if spans and start <= spans[-1][1]:
        spans[-1] = (spans[-1][0], max(spans[-1][1], end))
    else:
        spans.append((start, end))


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        _append_span(merged, start, end)
    return merged
