"""Column expressions and transformations shared by the document operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

KEY_TYPE = "struct<doc_id: bigint, content: bigint>"

_MAX_COPIES_PER_CHUNK = 10_000


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")


def word_count() -> Column:
    """Return the number of words in the text, or 0 if it is null."""
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast(
        "bigint"
    )


def document_key(*extra_cols: Column | str) -> Column:
    """Build a null-safe join key that distinguishes different texts with the same id."""
    content_hash = F.xxhash64("text", *extra_cols)
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), content_hash.alias("content")
    )


def with_copy_numbers(rows: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times (must be positive), adding a zero-based ``copy`` index.

    Indices are generated in chunks to bound the array size for heavily replicated rows.
    """
    chunks_df = rows.withColumn(
        "run", F.expr(f"EXPLODE(SEQUENCE(0, copies - 1, {_MAX_COPIES_PER_CHUNK}))")
    )
    copy_index = F.expr(
        f"EXPLODE(SEQUENCE(run, LEAST(run + {_MAX_COPIES_PER_CHUNK}, copies) - 1))"
    )
    return chunks_df.withColumn("copy", copy_index).drop("run")


def replicate_documents(
    docs: DataFrame, join_key: Column, copy_counts_df: DataFrame
) -> DataFrame:
    """Replicate each document by the sum of ``copies`` for its key in ``copy_counts_df``.

    Rows with the same key are interchangeable, so they are deduplicated before the shuffle.
    """
    totals_df = (
        copy_counts_df.groupBy("key")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )
    return (
        docs.select(join_key.alias("key"), F.struct("*").alias("row"))
        .dropDuplicates(["key"])
        .join(totals_df, "key")
        .transform(with_copy_numbers)
        .select("row.*")
    )
