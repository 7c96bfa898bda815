"""Count similarity links in dense clusters of near-duplicate vectors without pairwise comparison.

By the triangle inequality, two vectors within half the threshold angle of the same centroid are
linked. All such vectors form that centroid's *core*. Centroids are estimated from a sample, but
this only affects performance: vectors outside every core are compared as usual.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.vectors import as_matrix, normalize_rows
from orderloom.operators.joins import lookup_join, with_group_aggregates
from orderloom.sources.scratch import stage

# Minimum size of a dense cluster as a fraction of its scope. This bounds the number of centroids.
_DENSE_CLUSTER_FRACTION = 1 / 32
_ROUNDING_MARGIN = 1e-9
_CENTROIDS_TYPE = pa.list_(
    pa.struct({"core": pa.int64(), "direction": pa.list_(pa.float64())})
)


def with_cores(nodes_df: DataFrame, min_cosine: float, sample_rows: int) -> DataFrame:
    """Add each node's ``core`` id: a negative number, or null if it is outside every core.

    Dense clusters are detected from a sample of about ``sample_rows`` rows in each ``scope``
    whose ``peers`` count exceeds that size.
    """

    def find_scope_centroids(sample: pa.Table) -> pa.Table:
        centroids = pa.array([_find_centroids(sample, min_cosine)], _CENTROIDS_TYPE)
        return pa.table({"scope": sample["scope"][:1], "centres": centroids})

    sample_df = nodes_df.filter(
        f"peers > {sample_rows} AND PMOD(XXHASH64(node), peers) < {sample_rows}"
    )
    scope_ddl = nodes_df.select("scope").schema.toDDL()
    centroids_df = sample_df.groupBy("scope").applyInArrow(
        find_scope_centroids,
        f"{scope_ddl}, centres array<struct<core: bigint, direction: array<double>>>",
    )
    min_core_cosine = math.cos(math.acos(min_cosine) / 2) + _ROUNDING_MARGIN
    matching_centroids = F.filter(
        "centres", lambda centroid: _cosine_to(centroid["direction"]) >= min_core_cosine
    )
    joined_df = lookup_join(nodes_df, stage(centroids_df), "scope", "left")
    return joined_df.select(
        *nodes_df.columns, F.get(matching_centroids, 0)["core"].alias("core")
    )


def links_within_cores(nodes_df: DataFrame) -> DataFrame:
    """Return ``links`` and ``root`` for each ``node`` in a core.

    ``links`` sums the ``copies`` of the core's other nodes, and ``root`` is its smallest node id.
    """
    members_df = nodes_df.filter("core IS NOT NULL").select("node", "copies", "core")
    aggregates = [F.sum("copies").alias("core_rows"), F.min("node").alias("root")]
    with_totals_df = with_group_aggregates(members_df, ["core"], *aggregates)
    return with_totals_df.selectExpr("node", "core_rows - copies AS links", "root")


def _find_centroids(sample: pa.Table, min_cosine: float) -> list[dict]:
    """Greedily find unit centroids of the largest neighbourhoods, excluding assigned vectors."""
    unit_vectors = normalize_rows(as_matrix(sample["embedding"]))
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    centroids = []
    while (degrees := adjacency.sum(axis=1)).max() >= max(
        2, _DENSE_CLUSTER_FRACTION * len(unit_vectors)
    ):
        seed = int(degrees.argmax())
        members = np.flatnonzero(adjacency[seed])
        (direction,) = normalize_rows(unit_vectors[members].sum(axis=0, keepdims=True))
        centroids.append(
            {"core": -1 - sample["node"][seed].as_py(), "direction": direction}
        )
        adjacency[:, members] = False
    return centroids


def _cosine_to(direction: Column) -> Column:
    products = F.zip_with(direction, "embedding", lambda a, b: a * b)
    norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x) / norm
