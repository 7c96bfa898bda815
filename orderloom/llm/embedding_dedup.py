"""Near-duplicate detection for embeddings, using binary codes and exact cosine verification.

Each vector gets a code and a correction factor (see ``binary_codes``). The vectors of a group are
hashed into *cells* (LSH buckets) by bands of their code. Larger groups use longer bands to keep
cells small, and more hash tables to keep the false negative rate constant. Cells that are still
large are split into ``tiles``. These skip pairs within the core of a dense cluster of near
duplicates, which are known to be linked and only need counting (see ``vector_crowds``).

Within a tile, all cosine similarities are estimated from the codes. Only pairs whose upper
confidence bound reaches the threshold are recomputed from the vectors. Each tile emits link counts
and a spanning forest, so the full edge list is never materialised.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.binary_codes import Codebook, cheapest_banding
from orderloom.llm.execution import workspace
from orderloom.llm.tiles import TILE_COLUMNS, open_tiles
from orderloom.llm.vector_crowds import links_within_cores, with_cores
from orderloom.llm.vectors import (
    as_lists,
    as_matrix,
    normalize_rows,
    is_usable,
    paired_inner_products,
    filter_valid_vectors,
)
from orderloom.operators.components import with_connected_components
from orderloom.operators.joins import lookup_join, with_group_aggregates
from orderloom.sources.scratch import stage

_CELL_KEY = ["scope", "table", "band"]
_ENCODE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class LinkSettings:
    """Similarity threshold, recall and cost settings for near-duplicate detection.

    ``miss_chance`` is the probability that a pair at ``min_cosine`` shares no cell; it is lower
    for more similar pairs. The confidence bound is ``deviations`` standard deviations wide.
    ``posting_cost`` is the assumed cost of shuffling a vector to a cell, measured in similarity
    estimates. ``block_rows`` is the approximate number of rows per block.
    """

    min_cosine: float = 0.93
    miss_chance: float = 1e-5
    deviations: float = 4.0
    posting_cost: int = 4096
    block_rows: int = 1024


def link_near_vectors(
    vectors: DataFrame, group: Column, settings: LinkSettings = LinkSettings()
) -> DataFrame:
    """Cluster near-duplicate vectors into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row. Two rows are
    linked if they have the same non-null ``group`` and their cosine similarity, in double
    precision, is at least the threshold. ``component_id`` is the smallest id in the component, and
    ``kept`` flags the rows with that id.

    A row has no links if its id is null, or if its vector is null, empty or zero or has a null or
    non-finite element. Vectors of different lengths are never linked. Duplicate rows link to each
    other. Empty input returns no rows.
    """
    scope = F.struct(
        group.alias("group"), F.size("embedding").alias("dimensions")
    ).alias("scope")
    valid_df = filter_valid_vectors(vectors.filter(group.isNotNull()), scope).drop(
        "dimensions"
    )
    with workspace(vectors.sparkSession, "vector-links") as scratch:
        nodes = valid_df.groupBy("scope", "embedding").agg(
            F.count("*").alias("copies"), F.min("vec_id").alias("smallest_id")
        )
        nodes = scratch.stage(nodes.withColumn("node", F.monotonically_increasing_id()))
        encoded = scratch.stage(_with_codes(nodes, settings))
        tile_links = _compare_tiles(
            _assign_tiles(encoded, settings.block_rows), settings
        )
        links = scratch.stage(tile_links.unionByName(links_within_cores(encoded)))
        forest = links.filter("node != root").select("node", "root").distinct()
        nodes = with_group_aggregates(
            with_connected_components(_replace_with_digest(nodes), "node", forest),
            ["component"],
            F.min("smallest_id").alias("component_id"),
        )
        nodes = nodes.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        linked = lookup_join(
            _replace_with_digest(valid_df), nodes, "digest"
        ).selectExpr(
            "vec_id", "COALESCE(links, 0) + copies - 1 AS n_links", "component_id"
        )
        linked = stage(linked)
    invalid_df = vectors.filter(
        group.isNull() | F.col("vec_id").isNull() | ~is_usable()
    )
    singletons = invalid_df.selectExpr("BIGINT(vec_id) AS vec_id", "0L AS n_links")
    return (
        linked.unionByName(singletons, allowMissingColumns=True)
        .withColumn("component_id", F.coalesce("component_id", "vec_id"))
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _replace_with_digest(df: DataFrame) -> DataFrame:
    """Replace the scope and embedding columns with a 128-bit ``digest`` to use as a join key."""
    hashes = [F.xxhash64(F.lit(seed), "scope", "embedding") for seed in (1, 2)]
    return df.withColumn("digest", F.struct(*hashes)).drop("scope", "embedding")


def _with_codes(nodes: DataFrame, settings: LinkSettings) -> DataFrame:
    """Add each vector's ``core``, ``code``, ``factor`` and ``bands`` (one per hash table)."""
    sized = with_group_aggregates(
        nodes.drop("smallest_id"), ["scope"], F.count("*").alias("peers")
    )
    sized = with_cores(sized, settings.min_cosine, settings.block_rows)
    sized = sized.withColumn("magnitude", F.ceil(F.log2("peers"))).drop("peers")
    schema = f"{sized.schema.toDDL()}, code array<bigint>, factor double, bands array<bigint>"
    return sized.mapInArrow(partial(_encode, settings=settings), schema)


def _encode(
    batches: Iterator[pa.RecordBatch], settings: LinkSettings
) -> Iterator[pa.RecordBatch]:
    get_codebook = cache(Codebook)
    get_banding = cache(cheapest_banding)
    for batch in batches:
        shapes = np.column_stack(
            [batch["scope"].field("dimensions"), batch["magnitude"]]
        )
        for dimensions, magnitude in np.unique(shapes, axis=0).tolist():
            codebook = get_codebook(dimensions)
            banding = get_banding(
                2**magnitude / settings.posting_cost,
                settings.min_cosine,
                settings.miss_chance,
            )
            same_shape = batch.filter((shapes == [dimensions, magnitude]).all(axis=1))
            for start in range(0, len(same_shape), _ENCODE_BATCH_SIZE):
                rows = same_shape.slice(start, _ENCODE_BATCH_SIZE)
                codes, factors = codebook.encode(
                    normalize_rows(as_matrix(rows["embedding"]))
                )
                bands = codebook.bands(codes, *banding)
                columns = [
                    *rows.columns,
                    as_lists(codes.view(np.int64)),
                    factors,
                    as_lists(bands),
                ]
                yield pa.record_batch(
                    columns, [*rows.column_names, "code", "factor", "bands"]
                )


def _assign_tiles(encoded: DataFrame, block_rows: int) -> DataFrame:
    """Explode vectors into their cells and replicate each to every tile that covers its block."""
    postings = encoded.select("*", F.posexplode("bands").alias("table", "band"))
    return open_tiles(
        postings.withColumnRenamed("core", "side"), _CELL_KEY, block_rows
    ).select(
        *_CELL_KEY,
        *TILE_COLUMNS,
        F.slice("bands", 1, F.col("table")).alias("earlier_bands"),
        F.coalesce("side", "node").alias("side"),
        *["block", "node", "copies", "embedding", "code", "factor"],
    )


def _compare_tiles(tiles: DataFrame, settings: LinkSettings) -> DataFrame:
    """Return each linked node's link count (weighted by copies) and component root, per tile."""
    codebooks: dict[int, Codebook] = {}

    def compare_tile(tile: pa.Table) -> pa.Table:
        dimensions = len(tile["embedding"][0])
        if dimensions not in codebooks:
            codebooks[dimensions] = Codebook(dimensions)
        left, right = _find_tile_links(tile, codebooks[dimensions], settings)
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        src = np.concatenate([left, right])
        dst = np.concatenate([right, left])
        links = np.bincount(src, copies[dst], len(tile)).astype(np.int64)
        roots = nodes[_find_component_roots(src, dst, len(tile))]
        return pa.table({"node": nodes, "links": links, "root": roots}).filter(
            links > 0
        )

    by_tile = tiles.groupBy(*_CELL_KEY, *TILE_COLUMNS)
    return by_tile.applyInArrow(compare_tile, "node bigint, links bigint, root bigint")


def _find_tile_links(
    tile: pa.Table, codebook: Codebook, settings: LinkSettings
) -> tuple[np.ndarray, np.ndarray]:
    unit_vectors = normalize_rows(as_matrix(tile["embedding"]))
    factors = tile["factor"].to_numpy()
    codes = as_matrix(tile["code"], np.int64).view(np.uint8)
    blocks = tile["block"].to_numpy()
    sides = tile["side"].to_numpy()
    left_block, right_block = (
        np.flatnonzero(blocks == tile[column]) for column in TILE_COLUMNS
    )

    estimates = codebook.estimate(
        codes[left_block], factors[left_block], unit_vectors[right_block]
    )
    thresholds = settings.min_cosine - codebook.margin(
        factors[left_block], settings.deviations
    )
    rows, columns = np.nonzero(estimates >= thresholds[:, None].astype(np.float32))
    left = left_block[rows]
    right = right_block[columns]
    pair_mask = ((left < right) | (blocks[left] != blocks[right])) & (
        sides[left] != sides[right]
    )
    left, right = left[pair_mask], right[pair_mask]
    # Deduplicate across hash tables: count a pair only in the first table where it collides.
    for band in as_matrix(tile["earlier_bands"], np.int64).T:
        is_new = band[left] != band[right]
        left, right = left[is_new], right[is_new]
    is_match = (
        paired_inner_products(unit_vectors, left, unit_vectors, right)
        >= settings.min_cosine
    )
    return left[is_match], right[is_match]


def _find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return roots
