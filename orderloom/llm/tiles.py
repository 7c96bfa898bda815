"""Split pairwise comparisons within arbitrarily large buckets into tiles of bounded size.

A member is a ``node`` in a bucket. Members are hash-partitioned into *blocks*, and a *tile* pairs
two blocks, or one block with itself. Members with the same ``side`` need no comparison because the
result is already known; a null side means unassigned. No tiles are generated for pairs within a
bucket's largest side, so the cost of one huge group of near-duplicates is linear in its size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup_join

TILE_COLUMNS = ["low_block", "high_block"]


def diagonal_tiles(
    members: DataFrame, bucket: Sequence[str], block_size: int
) -> DataFrame:
    """Split each bucket of ``bucket_size`` members into blocks and pair each ``block`` with itself."""
    block = _block_index(bucket, F.ceil(F.col("bucket_size") / block_size))
    return members.withColumns(dict.fromkeys(["block", *TILE_COLUMNS], block))


def find_candidate_buckets(members: DataFrame, bucket: Sequence[str]) -> DataFrame:
    """Return buckets that have pairs to compare, with counts for ``largest_side`` and ``others``."""
    largest_side = F.max(F.when(F.col("side").isNotNull(), F.struct("count", "side")))
    largest_count = F.coalesce(largest_side["count"], F.lit(0))
    return (
        members.groupBy(*bucket, "side")
        .count()
        .groupBy(*bucket)
        .agg(
            largest_side["side"].alias("largest_side"),
            largest_count.alias("on_largest"),
            (F.sum("count") - largest_count).alias("others"),
        )
        .filter("others > 0 AND others + on_largest > 1")
    )


def open_tiles(members: DataFrame, bucket: Sequence[str], block_size: int) -> DataFrame:
    """Assign each member a ``block`` and replicate it once for every tile it belongs to.

    The largest side gets negative block indices, each paired with all non-negative blocks only.
    """
    n_negative, n_other = (
        F.ceil(F.col(count_col) / block_size) for count_col in ("on_largest", "others")
    )
    is_on_largest = F.col("side") == F.col("largest_side")
    block = F.when(is_on_largest, -1 - _block_index(bucket, n_negative)).otherwise(
        _block_index(bucket, n_other)
    )
    paired_blocks = F.sequence(
        F.when(is_on_largest, 0).otherwise(-n_negative), n_other - 1
    )
    return (
        lookup_join(members, find_candidate_buckets(members, bucket), bucket)
        .select(
            *members.columns,
            block.alias("block"),
            F.explode(paired_blocks).alias("met")
        )
        .withColumn("low_block", F.least("block", "met"))
        .withColumn("high_block", F.greatest("block", "met"))
    )


def _block_index(bucket: Sequence[str], n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node", *bucket), n_blocks)
