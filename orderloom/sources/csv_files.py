"""Read and write CSV files with a header row and an explicit schema."""

import re
from collections import defaultdict
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.clock import format_utc
from orderloom.functions.csv_text import has_open_quote, null_if_missing, split_record
from orderloom.operators.frames import union_all
from orderloom.schemas import ROW_NO, Schema, to_ddl

# RFC 4180 quoting, with whitespace preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Sort key that orders part files by part number, other files by path, and rows by their position
# in the file, including across input splits.
_FILE_ORDER = """STRUCT(
    IF(
        STARTSWITH(_metadata.file_name, 'part-'),
        TRY_CAST(SUBSTRING_INDEX(SUBSTRING_INDEX(SUBSTR(_metadata.file_name, 6), '-', 1), '.', 1)
            AS BIGINT),
        NULL
    ) AS part,
    _metadata.file_path,
    _metadata.file_block_start,
    MONOTONICALLY_INCREASING_ID() AS line
)"""

# Column where the reader stores records whose field count does not match the header.
_CORRUPT_RECORD_COLUMN = "_misfit_record"
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def read_input_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    optional_cols: Collection[str] = (),
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV export, or a directory of files with identical headers, by column name.

    Missing-value tokens and missing trailing fields become null, extra columns are ignored, and
    integers may be written like ``1.0``. The read fails on a missing column that is not in
    ``optional_cols``, a record with too many fields, or a value that cannot be cast to its type.
    ``row_no`` is added as a sort key for the source order.

    Files with quoted line breaks are not splittable and must each be read by a single task. An
    initial scan detects them so all other files can be split. Disabling ``multiline`` skips it.
    """
    lines = spark.read.text(path)
    open_quotes = lines.filter(has_open_quote(F.col("value"))).select(
        "_metadata.file_name"
    )
    multiline_files = (
        {unquote(name) for (name,) in open_quotes.distinct().collect()}
        if multiline
        else ()
    )
    paths_by_mode = defaultdict(list)
    for uri in map(unquote, lines.inputFiles()):
        paths_by_mode[uri.rpartition("/")[2] in multiline_files].append(
            _GLOB_CHARACTER.sub(r"\\\g<0>", uri)
        )
    if not paths_by_mode:
        raise ValueError(f"{path} holds no files")
    options = {
        **_DIALECT,
        "enforceSchema": False,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    dfs = []
    for is_multiline, paths in paths_by_mode.items():
        reader = spark.read.options(**options, multiLine=is_multiline)
        header = reader.csv(paths).schema
        if missing_cols := set(schema).difference(header.names, optional_cols):
            raise ValueError(f"{path} lacks the columns {sorted(missing_cols)}")
        raw_df = reader.schema(
            StructType([*header]).add(_CORRUPT_RECORD_COLUMN, "string")
        ).csv(paths)
        dfs.append(_cast_to_schema(_fail_on_extra_fields(raw_df, header.names), schema))
    return union_all(dfs)


def _fail_on_extra_fields(raw_df: DataFrame, header: list[str]) -> DataFrame:
    """Fail on a line with too many fields, whose values may stand in the wrong columns."""
    field_count = F.array_size(
        split_record(F.btrim(_CORRUPT_RECORD_COLUMN, F.lit("\r\n")))
    )
    # Referencing all columns also prevents column pruning, which would bypass the reader's
    # field count check.
    error_message = F.concat(
        F.lit("a line has too many fields: "), F.to_json(F.struct("*"))
    )
    is_valid = F.isnull(_CORRUPT_RECORD_COLUMN) | (field_count <= len(header))
    return raw_df.filter(F.when(is_valid, True).otherwise(F.raise_error(error_message)))


def _cast_to_schema(raw_df: DataFrame, schema: Schema) -> DataFrame:
    def cast_column(name: str) -> Column:
        column = null_if_missing(name) if name in raw_df.columns else F.lit(None)
        if schema[name] in ("int", "bigint"):
            column = F.regexp_replace(column, r"\.0+\z", "")
        return column.cast(schema[name]).alias(name)

    return raw_df.select(F.expr(_FILE_ORDER).alias(ROW_NO), *map(cast_column, schema))


def read_raw_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read unparsed lines from a directory of CSV files with one record per line."""
    return spark.read.text(path).selectExpr(
        f"{_FILE_ORDER} AS {ROW_NO}",
        "_metadata.file_path AS file_name",
        "value AS line_text",
    )


def _format_as_string(name: str, sql_type: str) -> Column:
    if sql_type == "timestamp":
        return F.concat(format_utc(name), F.lit("+00:00"))
    return F.col(name).cast("string")


def write_csv(df: DataFrame, path: str, codec: str | None = None) -> None:
    """Write a directory of CSV files with headers, preserving row order and overwriting ``path``.

    Timestamps are formatted like ``2018-01-10 12:00:00+00:00``, with fractional seconds only
    when nonzero. The files are compressed if ``codec`` is given.
    """
    formatted_df = df.withColumns(
        {name: _format_as_string(name, sql_type) for name, sql_type in df.dtypes}
    )
    formatted_df.write.mode("overwrite").options(**_DIALECT).csv(
        path, compression=codec
    )


def read_written_csv(
    spark: SparkSession, paths: str | list[str], schema: Schema
) -> DataFrame:
    """Read files written by ``write_csv`` and cast them to ``schema``."""
    string_schema = to_ddl(dict.fromkeys(schema, "string"))
    raw_df = (
        spark.read.schema(string_schema).options(**_DIALECT, multiLine=True).csv(paths)
    )
    return raw_df.selectExpr(
        *[f"CAST({name} AS {sql_type}) AS {name}" for name, sql_type in schema.items()]
    )
