"""Serving table maintenance. Each operation is idempotent and safe to rerun if interrupted."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.clock import to_instant, utc_midnight
from orderloom.jobs.gate import GatedTable
from orderloom.jobs.serving_table import purchased_before, purchased_within
from orderloom.operators.frames import empty_frame
from orderloom.operators.joins import bloom_prefilter
from orderloom.plans.flow import OrderFlow
from orderloom.quality.keys import require_unique_keys
from orderloom.schemas import PURCHASED_AT, SERVING_KEY
from orderloom.sources.partitioned import PartitionedTable
from orderloom.sources.scratch import HIGH_COMPRESSION_CODEC, Scratch, stage


def merge_updates(table: PartitionedTable, updates_df: DataFrame) -> DataFrame:
    """Upsert rows by order and seller, rewriting only the partitions with changes.

    Returns each update's key with its ``merge_action``: 'inserted', 'updated' or 'unchanged'.
    Updates with a null or duplicate key are rejected before anything is written. ``updates_df``
    is read twice, so stage it first if it is expensive to compute.
    """
    key_cols = list(SERVING_KEY)
    values = F.struct(*[name for name in table.schema if name not in key_cols])
    merge_action = (
        F.when(F.isnull("stored"), "inserted")
        .when(F.col("stored") == values, "unchanged")
        .otherwise("updated")
    )
    partition_col = table.layout.column
    stored_df = bloom_prefilter(table.read(), updates_df, key_cols).select(
        *key_cols, partition_col, values.alias("stored")
    )
    joined_df = updates_df.select(*table.schema).join(stored_df, key_cols, "left")
    classified_df = joined_df.select(
        *table.schema, partition_col, merge_action.alias("merge_action")
    )
    staged_df = stage(classified_df, HIGH_COMPRESSION_CODEC)
    require_unique_keys(staged_df, key_cols)
    changed_df = staged_df.filter("merge_action != 'unchanged'")
    # The join already found each replaced row's partition, which avoids another table scan.
    table.merge(
        changed_df,
        combine=lambda old, new: old.join(new, key_cols, "left_anti").unionByName(new),
        leaving=lambda _old, _new: changed_df.filter("merge_action = 'updated'"),
    )
    return staged_df.select(*key_cols, "merge_action")


def drift_by_partition(table: PartitionedTable, fresh_df: DataFrame) -> DataFrame:
    """Count current, changed, missing and obsolete rows per partition, relative to ``fresh_df``.

    Use this to find the periods that need a backfill because of late-arriving data.
    """
    key_cols = [table.layout.column, *SERVING_KEY]
    values = F.struct(*[name for name in table.schema if name not in key_cols])
    stored_df = table.read().select(*key_cols, values.alias("stored"))
    return (
        stored_df.join(
            table.placed(fresh_df).select(*key_cols, values.alias("fresh")),
            key_cols,
            "full",
        )
        .groupBy(table.layout.column)
        .agg(
            F.expr("COUNT_IF(stored = fresh) AS current_rows"),
            F.expr("COUNT_IF(stored != fresh) AS changed_rows"),
            F.expr("COUNT_IF(stored IS NULL) AS missing_rows"),
            F.expr("COUNT_IF(fresh IS NULL) AS obsolete_rows"),
            F.expr("NOT BOOL_AND(stored <=> fresh) AS is_stale"),
        )
    )


def backfill(
    flow: OrderFlow,
    table: PartitionedTable | GatedTable,
    start_date: date,
    end_date: date,
) -> None:
    """Recompute the rows purchased from ``start_date`` to ``end_date`` (UTC, inclusive).

    The date filter is applied after cleaning, so it never affects order deduplication.
    """
    if end_date < start_date:
        raise ValueError(
            f"the range ends on {end_date}, before it starts on {start_date}"
        )
    start_ts = utc_midnight(start_date)
    end_ts = utc_midnight(end_date + timedelta(days=1))
    purchase_ts = to_instant(PURCHASED_AT, flow.zone)
    orders_df = flow.orders_where((purchase_ts >= start_ts) & (purchase_ts < end_ts))
    with Scratch(orders_df.sparkSession, "backfill", HIGH_COMPRESSION_CODEC) as scratch:
        backfill_flow = flow.restricted_to(scratch.stage(orders_df))
        if isinstance(table, GatedTable):
            table.load(backfill_flow, "backfill", clearing=(start_ts, end_ts))
        else:
            recomputed_df = scratch.stage(backfill_flow.serving)
            table.replace_where(
                purchased_within(table.layout, start_ts, end_ts), recomputed_df
            )


def retention_cutoff(as_of: date, years: int) -> date:
    """Return the date ``years`` before ``as_of``; 29 February becomes the 28th in non-leap years."""
    try:
        return as_of.replace(year=as_of.year - years)
    except ValueError:
        return as_of.replace(year=as_of.year - years, day=28)


def archive_expired(
    table: PartitionedTable, archive: PartitionedTable, as_of: date, years: int
) -> None:
    """Move the rows purchased more than ``years`` before ``as_of`` to the archive.

    Rows are upserted into the archive before being deleted. A failure in between leaves them in
    both tables, and the next run completes the move without duplicates. A backfill can give an
    order and seller two purchase timestamps, so the timestamp is part of the archive key.
    """
    is_expired = purchased_before(
        table.layout, utc_midnight(retention_cutoff(as_of, years))
    )
    archive.upsert(table.read().filter(is_expired), [*SERVING_KEY, PURCHASED_AT])
    table.replace_where(is_expired, empty_frame(table.spark, table.schema))
