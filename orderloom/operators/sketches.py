"""Approximate aggregations using mergeable sketches of bounded size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numeric import all_of

# 2^14 registers give a standard error of 0.8% and near-exact counts for small groups.
_HLL_BITS = 14
# A frequent-items sketch that tracks k values has a maximum error of this factor times n / k.
_FREQUENCY_ERROR_FACTOR = 3.5
_MERGE_TASKS = 64


def distinct_sketch(*columns: str) -> Column:
    """Aggregate value combinations into a HyperLogLog sketch, skipping any that contain a null.

    Values are hashed first, since the sketch takes one column and would skip empty strings.
    """
    row_hash = F.when(
        all_of(F.isnotnull(name) for name in columns), F.xxhash64(*columns)
    )
    return F.hll_sketch_agg(row_hash, _HLL_BITS)


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float
) -> DataFrame:
    """Find values that make up at least a ``support`` fraction of a string column's non-null rows.

    All columns are processed in one pass. No value with a frequency below ``support / 2`` is
    reported, and ``approx_rows`` is off by at most ``support / 4`` of the non-null row count.
    Sketches are merged in two stages, so no task receives one per input split.
    """
    capacity = math.ceil(_FREQUENCY_ERROR_FACTOR / (support / 4))
    top_k = math.ceil(2 / support)
    partial_sketches = df.groupBy(F.spark_partition_id() % _MERGE_TASKS).agg(
        *[
            F.expr(
                f"APPROX_TOP_K_ACCUMULATE({c}, {capacity}) FILTER (WHERE {c} IS NOT NULL) AS {c}"
            )
            for c in columns
        ],
        *[F.count(name).alias(f"{name}_rows") for name in columns],
    )
    column_summaries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.expr(
                f"APPROX_TOP_K_ESTIMATE(APPROX_TOP_K_COMBINE({c}, {capacity}), {top_k}) AS top"
            ),
            F.sum(f"{c}_rows").alias("total_rows"),
        )
        for c in columns
    ]
    return (
        # Group by a constant so empty input returns no rows; a global aggregate would return one.
        partial_sketches.groupBy(F.lit(True))
        .agg(F.array(*column_summaries).alias("columns"))
        .select(F.inline("columns"))
        .select(
            "column_name",
            F.inline("top").alias("key_value", "approx_rows"),
            "total_rows",
        )
        .filter(F.col("approx_rows") >= F.col("total_rows") * (0.75 * support))
    )
