"""Ranks, running sums and exact quantiles for groups too large for one task.

Rows are range-partitioned, so a large group spans many tasks. One summary row per partition
then gives that partition's offset within its group. The partitioned data is staged because
range boundaries are sampled and must not differ between the two reads.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.sources.scratch import stage


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Add ``rank``, ``running_total`` and ``grand_total`` over a total ordering of the rows."""
    partitioned = stage(
        df.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())
    )
    offset_window = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy("_slice")
        .agg(F.count("*").alias("_rows"), F.sum(value_col).alias("_sum"))
        .select(
            "_slice",
            F.coalesce(F.sum("_rows").over(offset_window), F.lit(0)).alias(
                "_rows_before"
            ),
            F.coalesce(F.sum("_sum").over(offset_window), F.lit(0)).alias(
                "_sum_before"
            ),
            F.sum("_sum").over(Window.partitionBy()).alias("grand_total"),
        )
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Safe to broadcast: there is one offset per shuffle partition, regardless of row count.
    return partitioned.join(F.broadcast(offsets), "_slice").select(
        *df.columns,
        (F.col("_rows_before") + F.row_number().over(running_window)).alias("rank"),
        (F.col("_sum_before") + F.sum(value_col).over(running_window)).alias(
            "running_total"
        ),
        "grand_total",
    )


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *aggregates: Column,
) -> DataFrame:
    """Compute ``aggregates`` and the named exact quantiles of a non-null ``value_col`` per group.

    Quantile p is interpolated linearly at position p * (n - 1) of the n sorted values, as in
    Spark's ``percentile``, which would hold each group's values in one task. Null keys form
    groups. All columns of ``df`` are staged, so select only the required ones first.
    """
    sorted_df = stage(
        # Break ties by source partition so that even a heavily repeated value is distributed.
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*keys, value_col, "_source")
        .sortWithinPartitions(*keys, value_col)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
        .drop("_source")
    )
    weights = _compute_quantile_weights(sorted_df, keys, quantiles)
    weighted_sums = [
        F.sum(F.col(f"_{name}") * F.col(value_col)).alias(name) for name in quantiles
    ]
    joined = sorted_df.join(weights, "_place", "left" if aggregates else "inner")
    return joined.groupBy(*keys).agg(*aggregates, *weighted_sums)


def _compute_quantile_weights(
    sorted_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the IDs and interpolation weights of the rows adjacent to each quantile position."""
    window = Window.partitionBy(*keys)
    partition_stats = (
        sorted_df.groupBy(*keys, "_slice")
        .agg(F.min("_place").alias("_first_place"), F.count("*").alias("_rows"))
        .withColumn(
            "_before", F.sum("_rows").over(window.orderBy("_slice")) - F.col("_rows")
        )
        .withColumn("_last_rank", F.sum("_rows").over(window) - 1)
    )
    positions = {name: F.col("_last_rank") * float(p) for name, p in quantiles.items()}
    adjacent_ranks = [
        round_fn(pos) for pos in positions.values() for round_fn in (F.floor, F.ceil)
    ]
    return (
        partition_stats.withColumn(
            "_rank", F.explode(F.array_distinct(F.array(*adjacent_ranks)))
        )
        .filter("_rank >= _before AND _rank < _before + _rows")
        .select(
            F.expr("_first_place + _rank - _before AS _place"),
            *[
                F.greatest(1 - F.abs(F.col("_rank") - pos), F.lit(0.0)).alias(
                    f"_{name}"
                )
                for name, pos in positions.items()
            ],
        )
    )
