"""Column expressions for parsing CSV records stored in a string column.

Spark's CSV reader requires one schema for all files and silently repairs malformed quoting. These
expressions handle file drops where each file has its own schema and bad lines must be detected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that spreadsheet and DataFrame tools write for a missing value.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "null",
    "NULL",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# An RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# The only formats accepted for each type; Spark's casts are much more permissive.
_TYPE_PATTERNS = {
    "timestamp_ntz": r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?",
    "bigint": r"[0-9]+",
    "decimal(12,2)": r"-?[0-9]{1,10}(\.[0-9]{1,2})?",
    "double": r"-?[0-9]+(\.[0-9]+)?",
}


def has_open_quote(line: Column) -> Column:
    """Check for unclosed or malformed quotes, which may indicate a multiline record."""
    return line.contains('"') & ~line.rlike(_RECORD_PATTERN)


def split_record(record: Column) -> Column:
    """Split a record into unquoted fields; return null if its quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        record.rlike(_RECORD_PATTERN), F.transform(fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def null_if_missing(col_name: str) -> Column:
    """Replace values in ``MISSING_TOKENS`` with null."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return F.expr(f"IF(`{col_name}` IN ({tokens}), NULL, `{col_name}`)")


def parse_strictly(col_name: str, sql_type: str) -> Column:
    """Parse a string column as ``sql_type``; return null for null or malformed values."""
    text = F.col(col_name)
    if sql_type == "string":
        return text
    return F.when(
        text.rlike(rf"\A{_TYPE_PATTERNS[sql_type]}\z"), text.try_cast(sql_type)
    )
