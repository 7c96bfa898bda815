"""Deterministic stream deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.plans.cleaning import CleaningRule
from orderloom.schemas import ROW_NO


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit the row with the lowest ``row_no`` from each key's first batch, in update mode.

    ``dropDuplicates`` would keep an arbitrary row from that batch and shuffle every duplicate. An
    aggregation picks the right row and combines duplicates map-side. It re-emits a key whenever a
    duplicate arrives, but the min and max batch timestamps are only equal the first time.
    """
    value_columns = [name for name in stream_df.columns if name not in keys]
    return (
        # In a stream, this timestamp is checkpointed per batch, so it is stable across replays.
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            F.min_by(F.struct(*value_columns), ROW_NO).alias("_first"),
            F.expr("MIN(_batch_time) = MAX(_batch_time) AS _is_new"),
        )
        .filter("_is_new")
        .select(*keys, "_first.*")
    )


def clean_stream(stream_df: DataFrame, rule: CleaningRule, *columns: str) -> DataFrame:
    """Apply a keyed cleaning rule, selecting its key and ``columns``. Assumes ``row_no`` order."""
    valid_df = stream_df.filter(rule.is_usable()).select(*rule.key, *columns, ROW_NO)
    return deduplicate_stream(valid_df, rule.key)
