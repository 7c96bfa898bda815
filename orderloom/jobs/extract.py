"""The extract stage: clean and write the five inputs, and reconcile row counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import union_all
from orderloom.plans.cleaning import clean, find_cleaning_rule
from orderloom.schemas import RAW_INPUTS
from orderloom.session import map_concurrently
from orderloom.sources.tables import Tables


def write_cleaned_inputs(raw_tables: Tables, folder: str) -> Tables:
    """Write the cleaned inputs under their original names, so ``folder`` can be used as input."""

    def write_table(name: str) -> None:
        clean(raw_tables[name]).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )

    map_concurrently(raw_tables.spark, write_table, RAW_INPUTS)
    return Tables(raw_tables.spark, folder)


def reconcile_row_counts(raw_tables: Tables, cleaned_tables: Tables) -> DataFrame:
    """Count the rows read, dropped (incomplete, invalid or duplicate) and written per input."""
    status_dfs = []
    for name in RAW_INPUTS:
        raw_df = raw_tables[name]
        rule = find_cleaning_rule(raw_df.columns)
        table_name = F.lit(name).alias("table_name")
        row_status = (
            F.when(~rule.is_complete(), "missing")
            .when(rule.is_usable(), "usable")
            .otherwise("invalid")
        )
        status_dfs.append(raw_df.select(table_name, row_status.alias("fate")))
        status_dfs.append(
            cleaned_tables[name].select(table_name, F.lit("stored").alias("fate"))
        )
    # Add a placeholder row per table so that empty inputs still appear in the report.
    placeholder_df = raw_tables.spark.range(1).select(
        F.explode(F.lit(list(RAW_INPUTS))).alias("table_name"),
        F.lit(None).alias("fate"),
    )
    return (
        union_all([*status_dfs, placeholder_df])
        .groupBy("table_name")
        .agg(
            F.expr("COUNT_IF(fate != 'stored') AS rows_in"),
            F.expr("COUNT_IF(fate = 'missing') AS dropped_missing"),
            F.expr("COUNT_IF(fate = 'invalid') AS dropped_invalid"),
            F.expr(
                "COUNT_IF(fate = 'usable') - COUNT_IF(fate = 'stored') AS dropped_repeat"
            ),
            F.expr("COUNT_IF(fate = 'stored') AS rows_out"),
        )
    )
