"""Deduplication by key, using an explicit sort order to choose the row to keep."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row in the given sort order.

    Spark applies the rank-one limit both before and after the shuffle, so each map task emits
    at most one row per key, regardless of the number of duplicates. Unlike ``min_by`` over a
    struct, this form also allows column pruning in the scan.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")
