"""Parse mixed-schema CSV files supplied as rows of ``row_no``, ``file_name``, ``line_text``.

Headers are extracted by aggregation and joined back to the lines, so even a very large file
does not have to pass through a single task. They are staged first: once Spark knows that they
are small enough to broadcast, it does not shuffle the lines at all.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.csv_text import null_if_missing, parse_strictly, split_record
from orderloom.functions.numeric import all_of, any_of
from orderloom.operators.frames import with_computed_once
from orderloom.operators.joins import lookup_join
from orderloom.plans.cleaning import ORDER_RULE, RULES, CleaningRule
from orderloom.schemas import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY,
    PURCHASED_AT,
    ROW_NO,
    source_columns,
)
from orderloom.sources.scratch import stage

UNKNOWN_ROLE = "other"


def _drop_empty_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("line_text != ''")


def _rule_value_by_role(
    rules: Sequence[CleaningRule], expr_fn: Callable[[CleaningRule], Column]
) -> Column:
    """Return ``expr_fn(rule)`` for the rule matching the line's ``file_role``, or null if none."""
    return F.coalesce(
        *[F.when(F.col("file_role") == rule.role, expr_fn(rule)) for rule in rules]
    )


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header_row``, ``header`` column names and inferred ``file_role``."""
    first_line = F.min_by("line_text", ROW_NO).alias("line_text")
    headers = (
        _drop_empty_lines(lines)
        .groupBy("file_name")
        .agg(F.min(ROW_NO).alias("header_row"), first_line)
        .transform(with_computed_once, "header", split_record(F.col("line_text")))
        .drop("line_text")
    )
    role_cases = [
        F.when(
            all_of(F.array_contains("header", name) for name in rule.signature),
            rule.role,
        )
        for rule in RULES
    ]
    return headers.withColumn("file_role", F.coalesce(*role_cases, F.lit(UNKNOWN_ROLE)))


def parse_lines(
    lines: DataFrame, headers: DataFrame, rules: Sequence[CleaningRule] = RULES
) -> DataFrame:
    """Parse the files in ``headers`` into the typed columns of ``rules``, matched by header name.

    ``is_data`` is false for the header line. ``problem`` is 'layout' for malformed quoting or too
    many fields, 'value' for an unparseable number or timestamp in a column of the file's role,
    and null otherwise.
    """
    types = {
        name: dtype
        for rule in rules
        for name, dtype in source_columns(rule.schema).items()
    }
    positions = ", ".join(
        f"INT(ARRAY_POSITION(header, '{name}')) - 1 AS {name}" for name in types
    )
    layouts = headers.selectExpr(
        "file_name",
        "file_role",
        "header_row",
        "ARRAY_SIZE(header) AS width",
        f"STRUCT({positions}) AS position",
    )
    raw_fields = (
        lookup_join(_drop_empty_lines(lines), stage(layouts), "file_name")
        .transform(with_computed_once, "fields", split_record(F.col("line_text")))
        .withColumn("fits", F.expr("COALESCE(ARRAY_SIZE(fields) <= width, false)"))
        .withColumns(
            {c: F.expr(f"IF(fits, GET(fields, position.{c}), NULL)") for c in types}
        )
        .withColumns({name: null_if_missing(name) for name in types})
    )
    values = F.struct(
        *[parse_strictly(name, dtype).alias(name) for name, dtype in types.items()]
    )

    def has_parse_error(rule: CleaningRule) -> Column:
        # No total depends on the estimated delivery date, so a bad one does not reject the line.
        typed_cols = [
            c
            for c in source_columns(rule.schema)
            if types[c] != "string" and c != ESTIMATED_DELIVERY
        ]
        return any_of(
            F.expr(f"{name} IS NOT NULL AND value.{name} IS NULL")
            for name in typed_cols
        )

    error_type = F.when(~F.col("fits"), "layout").when(
        _rule_value_by_role(rules, has_parse_error), "value"
    )
    return with_computed_once(raw_fields, "value", values).select(
        ROW_NO,
        "file_name",
        "file_role",
        "line_text",
        F.expr(f"{ROW_NO} != header_row AS is_data"),
        error_type.alias("problem"),
        "value.*",
    )


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Parse the data lines of files that have ``order_status`` but no ``order_item_id`` column."""
    headers = (
        extract_file_headers(lines)
        .filter(F.array_contains("header", "order_status"))
        .filter(~F.array_contains("header", "order_item_id"))
        .withColumn("file_role", F.lit(ORDER_RULE.role))
    )
    order_cols = ("order_id", "customer_id", "order_status", PURCHASED_AT, DELIVERED_AT)
    parsed = parse_lines(lines, headers, [ORDER_RULE]).filter("is_data")
    return parsed.select(ROW_NO, "file_name", *order_cols, "problem")


def split_by_role(parsed: DataFrame) -> dict[str, DataFrame]:
    """Split successfully parsed data lines by file role, keyed by raw table name."""
    valid_lines = parsed.filter("is_data AND problem IS NULL")
    return {
        rule.table: valid_lines.filter(F.col("file_role") == rule.role).select(
            ROW_NO, *source_columns(rule.schema)
        )
        for rule in RULES
    }


def build_file_report(parsed: DataFrame) -> DataFrame:
    """Report each file's role and its counts of data lines, malformed lines and cleaned rows.

    All roles are counted in one pass. For roles that deduplicate by key, the output row count
    is the number of distinct keys among the usable lines.
    """
    is_usable = F.coalesce(
        _rule_value_by_role(RULES, lambda rule: rule.is_usable()), F.lit(False)
    )
    is_kept = F.expr("is_data AND problem IS NULL") & (
        is_usable | (F.col("file_role") == UNKNOWN_ROLE)
    )
    dedup_key = _rule_value_by_role(
        [rule for rule in RULES if rule.key],
        lambda rule: F.array(*[F.col(name).cast("string") for name in rule.key]),
    )
    return (
        parsed.withColumn("is_kept", is_kept)
        .groupBy(
            "file_name", "file_role", F.when(F.col("is_kept"), dedup_key).alias("key")
        )
        .agg(
            F.count_if("is_data").alias("rows_in"),
            F.count_if(F.expr("is_data AND problem IS NOT NULL")).alias("bad_lines"),
            F.count_if("is_kept").alias("kept"),
        )
        .groupBy("file_name", "file_role")
        .agg(
            F.sum("rows_in").alias("rows_in"),
            F.sum("bad_lines").alias("bad_lines"),
            F.sum(F.expr("IF(key IS NULL, kept, 1)")).alias("rows_out"),
        )
    )
