"""General-purpose DataFrame helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.schemas import Schema


def empty_frame(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    columns = [
        f"CAST(NULL AS {sql_type}) AS {name}" for name, sql_type in schema.items()
    ]
    return spark.range(1).selectExpr(*columns).filter("false")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def with_computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that downstream filters and projections do not recompute.

    The optimizer inlines a projected expression into every filter that references it, but it
    does not inline the output of a generator.
    """
    return rows.withColumn(name, F.explode(F.array(value)))
