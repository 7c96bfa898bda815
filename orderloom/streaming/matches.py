"""Streaming interval join between item rows and delivered order rows.

A stream-stream join pins all rows of an order to one state partition, so it cannot split a key
that later becomes skewed. Pending rows are buffered in a table instead, and each micro-batch is
matched with batch joins that detect hot keys on every run.
"""

import json
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.clock import MICROS_PER_DAY
from orderloom.operators.joins import salted_join
from orderloom.plans.cleaning import is_delivered
from orderloom.schemas import LANDED_AT, ORDER_ITEMS, ROW_NO
from orderloom.sources import files
from orderloom.sources.partitioned import PartitionedTable, build_hash_layout
from orderloom.streaming.runs import for_each_batch
from orderloom.streaming.sinks import DEFAULT_BUCKETS, BatchLog

DAYS_BEFORE_ITEM = 7
DAYS_AFTER_ITEM = 60
# Rows land in hourly batches, and one hour's rows may be split between two runs.
ALLOWED_DELAY_MICROS = 2 * MICROS_PER_DAY // 24

MATCHES_SCHEMA = {
    "item_row_no": "bigint",
    "order_row_no": "bigint",
    "order_id": "string",
    "seller_id": "string",
    "price": ORDER_ITEMS["price"],
    "wait_seconds": "bigint",
}


def get_match_candidates(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Union the joinable rows of both feeds, tagging each with its source ``feed``."""
    common_columns = (ROW_NO, "order_id", LANDED_AT)
    items_df = items.selectExpr(
        "'items' AS feed", *common_columns, "seller_id", "price"
    )
    orders_df = orders.filter(is_delivered()).selectExpr(
        "'orders' AS feed", *common_columns
    )
    return items_df.unionByName(orders_df, allowMissingColumns=True).filter(
        "order_id IS NOT NULL"
    )


def emit_matches(
    items: DataFrame,
    orders: DataFrame,
    path: str,
    checkpoint: str,
    buckets: int = DEFAULT_BUCKETS,
) -> BatchLog:
    """Append matching item and delivered order rows that land within the join window.

    Both feeds must arrive in ascending ``landed_at`` order. A row is evicted from state once the
    other feed's watermark has passed its join window.
    """
    spark = items.sparkSession
    candidates_df = get_match_candidates(orders, items)
    log = BatchLog(spark, path, MATCHES_SCHEMA)
    schema = {**dict(candidates_df.dtypes), "batch_no": "bigint"}
    layout = build_hash_layout("order_id", buckets)
    state_table = PartitionedTable(spark, f"{checkpoint}/waiting", schema, layout)
    process_batch = partial(
        _match_batch, waiting=state_table, log=log, progress=f"{checkpoint}/progress"
    )
    for_each_batch(candidates_df, f"{checkpoint}/stream", process_batch)
    return log


def match_items_to_orders(
    item_side_df: DataFrame, order_side_df: DataFrame
) -> DataFrame:
    """Join one candidate set's items to another's orders, returning ``MATCHES_SCHEMA`` rows."""
    items_df = item_side_df.filter("feed = 'items'").selectExpr(
        f"{ROW_NO} AS item_row_no",
        "order_id",
        "seller_id",
        "price",
        f"{LANDED_AT} AS item_at",
    )
    orders_df = order_side_df.filter("feed = 'orders'").selectExpr(
        f"{ROW_NO} AS order_row_no", "order_id", f"{LANDED_AT} AS order_at"
    )
    wait_micros = F.unix_micros("order_at") - F.unix_micros("item_at")
    return (
        salted_join(orders_df, items_df, "order_id")
        .filter(
            wait_micros.between(
                -DAYS_BEFORE_ITEM * MICROS_PER_DAY, DAYS_AFTER_ITEM * MICROS_PER_DAY
            )
        )
        .withColumn(
            "wait_seconds", F.unix_seconds("order_at") - F.unix_seconds("item_at")
        )
        .select(*MATCHES_SCHEMA)
    )


def _match_batch(
    batch: DataFrame,
    batch_no: int,
    waiting: PartitionedTable,
    log: BatchLog,
    progress: str,
) -> None:
    new_df = batch.withColumn("batch_no", F.lit(batch_no).cast("bigint"))
    # On replay, this batch's rows may already be in state. Exclude them to stay idempotent.
    is_prior_batch = F.col("batch_no") < batch_no
    buffered_df = (
        waiting.read_for(new_df).filter(is_prior_batch).select(*new_df.columns)
    )
    log.write(
        match_items_to_orders(new_df, buffered_df.union(new_df)).union(
            match_items_to_orders(buffered_df, new_df)
        ),
        batch_no,
    )
    is_retained = is_prior_batch & ~_is_expired(
        _advance_feed_progress(progress, batch, batch_no)
    )
    waiting.merge(
        new_df,
        lambda existing_df, incoming_df: existing_df.filter(is_retained).unionByName(
            incoming_df
        ),
    )


def _advance_feed_progress(
    progress: str, batch: DataFrame, batch_no: int
) -> dict[str, int]:
    """Save each feed's high watermark for this batch and return the previous batch's watermarks."""
    spark = batch.sparkSession
    current_path = f"{progress}/{batch_no}.json"
    previous_path = f"{progress}/{batch_no - 1}.json"
    previous_watermarks = (
        json.loads(files.read_text(spark, previous_path)) if batch_no else {}
    )
    if not files.exists(spark, current_path):
        batch_watermarks = dict(
            batch.groupBy("feed").agg(F.unix_micros(F.max(LANDED_AT))).collect()
        )
        files.write_text(
            spark, current_path, json.dumps({**previous_watermarks, **batch_watermarks})
        )
    return previous_watermarks


def _is_expired(watermarks: dict[str, int]) -> Column:
    expired = F.lit(False)
    retention_rules = [
        ("items", "orders", DAYS_AFTER_ITEM),
        ("orders", "items", DAYS_BEFORE_ITEM),
    ]
    for feed, other_feed, retention_days in retention_rules:
        if other_feed in watermarks:
            cutoff_micros = (
                watermarks[other_feed]
                - ALLOWED_DELAY_MICROS
                - retention_days * MICROS_PER_DAY
            )
            expired |= (F.col("feed") == feed) & (
                F.unix_micros(LANDED_AT) < cutoff_micros
            )
    return expired
