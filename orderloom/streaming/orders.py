"""Incremental jobs on the order feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.clock import date_in_zone, year_of
from orderloom.jobs.gate import GatedTable
from orderloom.jobs.serving_table import serving_table
from orderloom.plans.cleaning import ORDER_RULE, is_delivered
from orderloom.schemas import (
    DELIVERED_AT,
    LANDED_AT,
    ESTIMATED_DELIVERY,
    PURCHASED_AT,
    ROW_NO,
    SERVING_KEY,
)
from orderloom.sources.partitioned import (
    PartitionLayout,
    PartitionedTable,
    build_hash_layout,
)
from orderloom.sources.scratch import HIGH_COMPRESSION_CODEC, Scratch
from orderloom.streaming.arrivals import clean_stream
from orderloom.streaming.lookups import OrderLookups
from orderloom.streaming.runs import for_each_batch
from orderloom.streaming.sinks import (
    DEFAULT_BUCKETS,
    BatchLog,
    append_stream,
    upsert_stream,
)

LATE_AFTER_DAYS = 7

_ORDER_VALUES = ("customer_id", PURCHASED_AT, DELIVERED_AT)


def load_new_orders(
    orders: DataFrame, lookups: OrderLookups, path: str, checkpoint: str
) -> PartitionedTable:
    """Enrich newly delivered orders from ``lookups`` and merge them into the serving table.

    Orders must arrive in ascending ``row_no`` order and after their items. An order's first
    complete delivered row is final, so the merge is insert-only and never rewrites files.
    """
    table = serving_table(orders.sparkSession, path)

    def load_batch(new_orders_df: DataFrame, _batch_no: int) -> None:
        with Scratch(table.spark, "load", HIGH_COMPRESSION_CODEC) as scratch:
            table.insert_missing(
                scratch.stage(lookups.flow_for(new_orders_df).serving), SERVING_KEY
            )

    for_each_batch(
        clean_stream(orders, ORDER_RULE, *_ORDER_VALUES, ESTIMATED_DELIVERY),
        checkpoint,
        load_batch,
    )
    return table


def load_new_orders_with_quality_gate(
    orders: DataFrame, lookups: OrderLookups, table: GatedTable, checkpoint: str
) -> None:
    """Load orders like ``load_new_orders``, quarantining batches that fail the quality gate."""

    def load_batch(new_orders_df: DataFrame, _batch_no: int) -> None:
        if not new_orders_df.isEmpty():
            table.load(lookups.flow_for(new_orders_df), "incremental")

    for_each_batch(
        clean_stream(orders, ORDER_RULE, *_ORDER_VALUES, ESTIMATED_DELIVERY),
        checkpoint,
        load_batch,
    )


def emit_delivered_orders(orders: DataFrame, path: str, checkpoint: str) -> BatchLog:
    """Append each order once, when its first complete delivered row arrives."""
    first_delivered_df = clean_stream(orders, ORDER_RULE, *_ORDER_VALUES)
    return append_stream(first_delivered_df, path, checkpoint, "update")


def track_statuses(
    orders: DataFrame, path: str, checkpoint: str, buckets: int = DEFAULT_BUCKETS
) -> PartitionedTable:
    """Upsert each order's latest status and whether it is ready for the incremental load."""
    statuses_df = (
        orders.filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.max_by("order_status", ROW_NO).alias("latest_status"),
            F.count("*").alias("row_count"),
            F.min(LANDED_AT).alias("first_landed_at"),
            F.max(LANDED_AT).alias("last_landed_at"),
            (F.count_if(ORDER_RULE.is_usable()) > 0).alias("is_ready"),
        )
    )
    layout = build_hash_layout("order_id", buckets)
    return upsert_stream(statuses_df, ["order_id"], path, layout, checkpoint)


def monitor_feed(orders: DataFrame, path: str, checkpoint: str) -> PartitionedTable:
    """Upsert counts of missing keys, invalid timestamps and late rows per UTC landing date."""
    days_late = F.datediff("landed_date", F.to_date(DELIVERED_AT))
    metric_conditions = {
        "missing_key": F.isnull("order_id") | F.isnull("customer_id"),
        "delivered_rows": is_delivered(),
        "incomplete_rows": is_delivered()
        & (F.isnull(PURCHASED_AT) | F.isnull(DELIVERED_AT)),
        "reversed_rows": F.col(DELIVERED_AT) < F.col(PURCHASED_AT),
        "late_rows": days_late > LATE_AFTER_DAYS,
    }
    daily_metrics_df = (
        orders.withColumn("landed_date", date_in_zone(LANDED_AT))
        .groupBy("landed_date")
        .agg(
            F.count("*").alias("row_count"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            ],
        )
    )
    layout = PartitionLayout("landed_year", "landed_date", year_of)
    return upsert_stream(daily_metrics_df, ["landed_date"], path, layout, checkpoint)
