"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from orderloom.schemas import TABLES, Schema, to_ddl

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp": pa.timestamp("us", "UTC"),
}
_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "timestamp": lambda text: datetime.fromisoformat(text).replace(tzinfo=timezone.utc),
}


def _make_arrow_column(values: list, sql_type: str) -> pa.Array:
    if sql_type.startswith("decimal"):
        precision, scale = map(int, sql_type[len("decimal(") : -1].split(","))
        decimals = [None if value is None else Decimal(str(value)) for value in values]
        return pa.array(decimals, pa.decimal128(precision, scale))
    parse = _PARSERS.get(sql_type, str)
    parsed = [parse(value) if isinstance(value, str) else value for value in values]
    return pa.array(parsed, _ARROW_TYPES[sql_type])


def make_arrow_table(schema: Schema, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Build a table from tuples or dicts, parsing ISO dates and times. Missing values are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    return pa.table(
        {
            name: _make_arrow_column([r.get(name) for r in records], sql_type)
            for name, sql_type in schema.items()
        }
    )


def make_df(
    spark: SparkSession, schema: Schema, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Build a DataFrame from rows in any format accepted by ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def write_tables(folder: Path, **tables: Iterable[tuple | Mapping]) -> str:
    """Write all tables to ``folder`` as Parquet. Tables not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (0, 0) if v is None else (1, round(v, 9) if type(v) is float else v)
        for v in row
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect and sort the rows, converting timezone-aware timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def _approx_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that the rows match in any order, including duplicates, within float tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, list)
        else collect_sorted_rows(expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_approx_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def list_data_files(folder: Path | str) -> set[Path]:
    """List Parquet files recursively. Spark never reuses file names, so rewrites are detectable."""
    return set(Path(folder).rglob("part-*.parquet"))


def find_connected_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> set[frozenset]:
    """Return the connected components of a small graph."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())
