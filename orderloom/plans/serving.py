"""Conform enriched rows to the serving table's schema and key constraint."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.frames import with_computed_once
from orderloom.schemas import MAX_ID_LENGTH, SERVING, SERVING_KEY, SERVING_NUMERIC_TYPES

_ID_TOO_LONG = " OR ".join(f"LENGTH({name}) > {MAX_ID_LENGTH}" for name in SERVING_KEY)
_OVERFLOWED = " OR ".join(f"{name} IS NULL" for name in SERVING_NUMERIC_TYPES)

# Columns in which ``conform_to_serving_schema`` preserves the numeric values before casting.
ORIGINAL_COLUMNS = {f"original_{name}": name for name in SERVING_NUMERIC_TYPES}

# Flag column for rows whose key is known to be unique.
IS_UNIQUE_KEY = "is_alone"


def _cast_to_serving_types() -> dict[str, Column]:
    """Cast numeric columns to serving types, rounding half away from zero; null on overflow."""
    return {
        name: F.expr(f"TRY_CAST({name} AS {sql_type})")
        for name, sql_type in SERVING_NUMERIC_TYPES.items()
    }


def conform_to_serving_schema(
    enriched: DataFrame,
    passthrough_columns: Sequence[str] = (),
    unique_key_sql: str = "false",
) -> DataFrame:
    """Cast and deduplicate rows, adding a ``reject_reason`` that is null for valid rows.

    The output includes ``ORIGINAL_COLUMNS`` and ``passthrough_columns``. Deduplication runs
    before the window, which therefore sees at most one row per address of the order's customer.
    Rows matching the ``unique_key_sql`` predicate are assumed to have a unique key and skip
    the shuffle.
    """
    original_values = {
        original: F.col(name) for original, name in ORIGINAL_COLUMNS.items()
    }
    extra_columns = (*ORIGINAL_COLUMNS, *passthrough_columns)
    reject_reason = (
        F.when(F.expr(_ID_TOO_LONG), "id_too_long")
        .when(F.expr(_OVERFLOWED), "overflow")
        .when(F.col("_versions") > 1, "key_conflict")
    )
    converted = enriched.withColumns({**original_values, **_cast_to_serving_types()})
    unique_rows = converted.filter(unique_key_sql).selectExpr(
        *SERVING, *extra_columns, "1L AS _versions"
    )
    deduplicated_rows = (
        converted.filter(f"NOT ({unique_key_sql})")
        .groupBy(*SERVING)
        .agg(*[F.min(name).alias(name) for name in extra_columns])
        .withColumn("_versions", F.count("*").over(Window.partitionBy(*SERVING_KEY)))
    )
    return (
        unique_rows.unionByName(deduplicated_rows)
        .withColumn("reject_reason", reject_reason)
        .drop("_versions")
    )


def get_valid_serving_rows(
    enriched: DataFrame, unique_key_sql: str = "false"
) -> DataFrame:
    """Return the rows ``conform_to_serving_schema`` accepts, for loads without reject reporting.

    A key is conflict-free if and only if each column's min equals its max. This check takes
    one shuffle, which rows matching the ``unique_key_sql`` predicate skip.
    """
    value_columns = [name for name in SERVING if name not in SERVING_KEY]
    no_conflict_sql = " AND ".join(
        f"MIN({name}) = MAX({name})" for name in value_columns
    )
    converted = enriched.filter(f"NOT ({_ID_TOO_LONG})").withColumns(
        _cast_to_serving_types()
    )
    # Predicate pushdown into only one branch would prevent shuffle reuse between the two.
    unique_rows = with_computed_once(
        converted.filter(unique_key_sql), "_row", F.struct(*SERVING)
    ).select("_row.*")
    deduplicated_rows = (
        converted.filter(f"NOT ({unique_key_sql})")
        .groupBy(*SERVING_KEY)
        .agg(
            F.expr(f"{no_conflict_sql} AND NOT BOOL_OR({_OVERFLOWED}) AS loadable"),
            *[F.expr(f"MIN({name}) AS {name}") for name in value_columns],
        )
        .filter("loadable")
        .select(*SERVING)
    )
    return unique_rows.filter(f"NOT ({_OVERFLOWED})").unionByName(deduplicated_rows)
