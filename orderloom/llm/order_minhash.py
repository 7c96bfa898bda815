"""Near-duplicate document detection with Order MinHash, verified by banded alignment.

Texts with identical word sequences collapse into one *node*. Nodes that share a sketch key fall
into the same *bucket* and are candidate pairs. Buckets can be heavily skewed, so their pairs are
never fully enumerated. Instead:

1. Within each block, align the pairs in a minimum spanning forest. It has fewer edges than the
   block has members, and connects nearly all of any group of near duplicates.
2. Prune hot buckets, where a common passage makes dissimilar texts collide. Shingle counts show,
   without generating pairs, which texts have too much unique content to match.
3. Filter the remaining cross-class pairs in bounded-size tiles, using a bitmap lower bound with
   no false negatives, and align every pair that passes.

The resulting duplicate classes are identical to those from aligning every candidate pair.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from orderloom.llm import alignment
from orderloom.llm.documents import (
    KEY_TYPE,
    document_key,
    replicate_documents,
    text_bytes,
)
from orderloom.llm.execution import map_rows, workspace
from orderloom.llm.tiles import (
    TILE_COLUMNS,
    diagonal_tiles,
    find_candidate_buckets,
    open_tiles,
)
from orderloom.operators.components import with_connected_components
from orderloom.operators.frames import with_computed_once
from orderloom.operators.joins import lookup_join, with_group_aggregates
from orderloom.sources.scratch import Scratch, stage

# Selects pairs in a tile, given its distance matrix and each member's earlier sketch keys.
PairSelector = Callable[[np.ndarray, list], Iterator[tuple[int, int]]]

_BUCKET_KEY = ["bucket"]
_TILE_KEY = [*_BUCKET_KEY, *TILE_COLUMNS]
# Class ids are used as side ids (see ``tiles``); this sentinel never collides with one.
_SIDE_WITHOUT_SLACK = -1


@dataclass(frozen=True)
class SketchSettings:
    """Settings for similarity (see ``alignment``) and candidate generation.

    A pair with similarity s collides on a key with probability about s ** ``minima``, so the
    default ``keys`` miss three in a million pairs at the threshold. Each task compares blocks of
    about ``block_size`` members; the block size does not affect the results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    minima: int = 4
    keys: int = 24
    block_size: int = 512


def near_duplicate_classes(
    docs: DataFrame, settings: SketchSettings = SketchSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and a ``kept`` flag for each row.

    A class is a connected component of similar texts. Its id is its smallest ``doc_id``, and
    exactly one row with that id is kept. Case and whitespace are normalized, so null, empty and
    blank texts form one class. Repeated rows are treated like any other duplicates; null ids
    sort last. Texts are never truncated, other columns are ignored, and empty input returns no
    rows.
    """
    return _assign_duplicate_classes(docs, settings).select(
        "key.doc_id", "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SketchSettings = SketchSettings()
) -> DataFrame:
    """Keep one document per duplicate class, preserving all columns."""
    copy_counts = _assign_duplicate_classes(docs, settings).selectExpr(
        "key", "INT(kept) AS copies"
    )
    return replicate_documents(docs, document_key(), copy_counts)


def _assign_duplicate_classes(docs: DataFrame, settings: SketchSettings) -> DataFrame:
    texts = docs.select(document_key().alias("key"), text_bytes().alias("text"))
    with workspace(docs.sparkSession, "minhash") as scratch:
        sketches = map_rows(
            texts,
            partial(_compute_sketches, settings=settings),
            f"key {KEY_TYPE}, digest binary, length int, bitmap binary, buckets array<bigint>",
        )
        sketches = scratch.stage(
            sketches.withColumn("row", F.monotonically_increasing_id())
        )
        node_id = F.min("row").alias("node")
        sketches = scratch.stage(with_group_aggregates(sketches, ["digest"], node_id))
        nodes = _find_components(
            sketches.filter("row = node"), texts, settings, scratch
        )

        rows = lookup_join(sketches.select("key", "row", "node"), nodes, "node", "left")
        rows = scratch.stage(
            rows.withColumn("component", F.coalesce("component", "node"))
        )
        sort_key = F.struct(F.col("key.doc_id").isNull(), "key", "row")
        classes = with_group_aggregates(
            rows,
            ["component"],
            F.min("key.doc_id").alias("class_id"),
            F.count("*").alias("class_size"),
            F.min(sort_key)["row"].alias("kept_row"),
        )
        return stage(
            classes.selectExpr(
                "key", "class_id", "class_size", "row = kept_row AS kept"
            )
        )


def _compute_sketches(
    texts: Iterator[tuple], settings: SketchSettings
) -> Iterator[tuple]:
    multipliers = alignment.make_hash_multipliers(settings.keys)
    for key, text in texts:
        shingles = alignment.hash_shingles(text, settings.shingle_words)
        labelled = alignment.with_occurrence_labels(shingles)
        buckets = alignment.order_sketch(labelled, multipliers, settings.minima)
        bitmap = alignment.parity_bitmap(labelled)
        yield key, xxh3_128_digest(shingles), len(shingles), bitmap, buckets


def _find_components(
    nodes: DataFrame, texts: DataFrame, settings: SketchSettings, scratch: Scratch
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that shares a bucket with another."""
    postings = nodes.select(F.explode("buckets").alias("bucket"), "node")
    members = with_group_aggregates(
        postings, ["bucket"], F.count("*").alias("bucket_size")
    )
    members = scratch.stage(members.filter("bucket_size > 1"))
    candidates = nodes.join(members.select("node").distinct(), "node")
    candidates = scratch.stage(texts.dropDuplicates(["key"]).join(candidates, "key"))

    def find_edges(tiles: DataFrame, select_pairs: PairSelector) -> DataFrame:
        pairs = _select_candidate_pairs(
            lookup_join(tiles, candidates, "node"), settings.threshold, select_pairs
        )
        return _verify_pairs(pairs, candidates.select("node", "text"), settings)

    singletons = members.withColumn("class", F.col("node"))
    forest_edges = find_edges(
        diagonal_tiles(singletons, _BUCKET_KEY, settings.block_size), _spanning_forest
    )
    classes = with_connected_components(
        candidates.select("node"), "node", forest_edges
    ).toDF("node", "class")
    class_members = scratch.stage(members.join(classes, "node")).withColumn(
        "side", F.col("class")
    )
    pruned = _prune_hot_buckets(class_members, candidates, settings, scratch)
    remaining_edges = find_edges(
        open_tiles(pruned, _BUCKET_KEY, settings.block_size), _first_collision_pairs
    )
    return with_connected_components(classes, "class", remaining_edges).select(
        "node", "component"
    )


def _prune_hot_buckets(
    members: DataFrame, texts: DataFrame, settings: SketchSettings, scratch: Scratch
) -> DataFrame:
    """Drop members of hot buckets that cannot match any other class in those buckets.

    A shingle unique to one class is a gap in every remaining alignment. To match anything, a text
    must therefore be similar to its best possible match: its shared shingles alone. A text has
    no *slack* if those gaps exceed its share of a pair's gap budget. Two such texts can never be
    similar, so they are all assigned to the same side.
    """
    hot_buckets = find_candidate_buckets(members, _BUCKET_KEY).filter(
        F.col("others") > settings.block_size
    )
    hot_buckets = scratch.stage(hot_buckets.select("bucket"))
    if hot_buckets.isEmpty():
        return members
    hot_members = lookup_join(members, hot_buckets, "bucket", "left_semi")
    texts = texts.join(hot_members.select("node", "class").distinct(), "node")
    length, shared = F.col("length"), F.col("shared")
    gaps = length - shared
    max_gaps = partial(alignment.allowed_gaps, threshold=settings.threshold)
    candidates = (
        _count_shared_shingles(texts, settings.shingle_words, scratch)
        .filter(gaps <= max_gaps(length + shared))
        .select("node", (gaps <= max_gaps(length)).alias("has_slack"))
    )
    side = F.when(F.col("has_slack"), F.col("side")).otherwise(_SIDE_WITHOUT_SLACK)
    pruned = (
        hot_members.join(candidates, "node")
        .withColumn("side", side)
        .select(*members.columns)
    )
    return scratch.stage(
        lookup_join(members, hot_buckets, "bucket", "left_anti").unionByName(pruned)
    )


def _count_shared_shingles(
    texts: DataFrame, shingle_words: int, scratch: Scratch
) -> DataFrame:
    """Count the shingles each ``node`` shares with other classes, omitting nodes with none."""

    def label_shingles(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *metadata, text in rows:
            labelled = alignment.with_occurrence_labels(
                alignment.hash_shingles(text, shingle_words)
            )
            yield *metadata, labelled.view(np.int64)

    schema = "node bigint, class bigint, length int, shingles array<bigint>"
    shingle_arrays = scratch.stage(
        map_rows(
            texts.select("node", "class", "length", "text"), label_shingles, schema
        )
    )
    shingles = shingle_arrays.select(
        "node", "class", "length", F.explode("shingles").alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("class") < F.max("class")).alias("is_shared")
    )
    shared_shingles = lookup_join(
        shingles, shingle_flags.filter("is_shared"), "shingle", "left_semi"
    )
    return shared_shingles.groupBy("node", "length").agg(F.count("*").alias("shared"))


def _select_candidate_pairs(
    tiles: DataFrame, threshold: float, select_pairs: PairSelector
) -> DataFrame:
    """Apply the bitmap filter to each tile and return the pairs chosen by ``select_pairs``."""

    def generate_pairs(members: Iterator[tuple]) -> Iterator[tuple]:
        for (bucket, low, high), tile in groupby(members, itemgetter(0, 1, 2)):
            *_, blocks, nodes, classes, lengths, bitmaps, keys = zip(*tile)
            max_gaps = alignment.allowed_gaps(np.add.outer(lengths, lengths), threshold)
            distances = _gap_lower_bounds(bitmaps, np.array(lengths)) / max_gaps
            in_other_tile = np.add.outer(blocks, blocks) != low + high
            distances[
                (distances > 1) | in_other_tile | np.equal.outer(classes, classes)
            ] = np.inf
            earlier_keys = [node_keys[: node_keys.index(bucket)] for node_keys in keys]
            for i, j in select_pairs(distances, earlier_keys):
                yield nodes[i], nodes[j], classes[i], classes[j]

    sorted_tiles = (
        tiles.select(
            *_TILE_KEY, "block", "node", "class", "length", "bitmap", "buckets"
        )
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, F.desc("length"), "node")
    )
    pairs = map_rows(
        sorted_tiles,
        generate_pairs,
        "a bigint, b bigint, class_a bigint, class_b bigint",
    )
    return pairs.distinct()


def _spanning_forest(
    distances: np.ndarray, _earlier_keys: list
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a minimum spanning forest using Prim's algorithm."""
    unvisited = np.ones(len(distances), bool)
    min_distances = np.full(len(distances), np.inf)
    parents = np.zeros(len(distances), int)
    for _ in distances:
        node = min_distances.argmin()
        if min_distances[node] == np.inf:
            node = unvisited.argmax()
        else:
            yield min(node, parents[node]), max(node, parents[node])
        unvisited[node], min_distances[node] = False, np.inf
        is_closer = unvisited & (distances[node] < min_distances)
        min_distances[is_closer], parents[is_closer] = distances[node, is_closer], node


def _first_collision_pairs(
    distances: np.ndarray, earlier_keys: list
) -> Iterator[tuple[int, int]]:
    """Yield all candidate pairs, skipping those handled in the bucket of an earlier shared key."""
    for i, j in np.argwhere(np.triu(distances < np.inf)).tolist():
        if set(earlier_keys[i]).isdisjoint(earlier_keys[j]):
            yield i, j


def _gap_lower_bounds(bitmaps: Sequence[bytes], lengths: np.ndarray) -> np.ndarray:
    """Return pairwise lower bounds on alignment gaps. Inputs must be sorted longest first."""
    gaps, width = np.zeros((len(bitmaps), len(bitmaps))), None
    for i in range(1, len(bitmaps)):
        if len(bitmaps[i]) != width:
            width = len(bitmaps[i])
            folded = np.array(
                [
                    _fold_bitmap(bitmap, width)
                    for bitmap in bitmaps
                    if len(bitmap) >= width
                ]
            )
        gaps[i, :i] = np.bitwise_count(folded[:i] ^ folded[i]).sum(axis=1)
    return np.maximum(gaps + gaps.T, np.abs(lengths[:, None] - lengths))


def _fold_bitmap(bitmap: bytes, width: int) -> np.ndarray:
    return np.bitwise_xor.reduce(
        np.frombuffer(bitmap, np.uint64).reshape(-1, width // 8)
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, settings: SketchSettings
) -> DataFrame:
    """Verify pairs by full-text alignment and return the class ids of those that match."""

    @F.udf("boolean", useArrow=True)
    def is_similar(left: bytes, right: bytes) -> bool:
        shingles = [
            alignment.hash_shingles(text, settings.shingle_words)
            for text in (left, right)
        ]
        return alignment.is_similar(*shingles, settings.threshold)

    for node_col in ("a", "b"):
        pairs = lookup_join(pairs, texts.toDF(node_col, f"text_{node_col}"), node_col)
    compared = with_computed_once(pairs, "aligned", is_similar("text_a", "text_b"))
    return compared.filter("aligned").select("class_a", "class_b")
