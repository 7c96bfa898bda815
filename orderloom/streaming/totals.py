"""Incremental seller totals and daily revenue. Line items arrive in ascending ``row_no`` order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.clock import date_in_zone, month_of
from orderloom.functions.numeric import money_sum
from orderloom.operators.dedup import keep_first
from orderloom.operators.joins import anti_join, bloom_prefilter
from orderloom.plans.cleaning import ITEM_RULE, ORDER_RULE
from orderloom.plans.totals import (
    repartition_by_order,
    line_value,
    compute_seller_totals,
)
from orderloom.schemas import (
    DELIVERED_AT,
    LANDED_AT,
    MONEY,
    ESTIMATED_DELIVERY,
    PURCHASED_AT,
    ROW_NO,
    SELLER_TOTALS,
    SERVING_KEY,
)
from orderloom.sources.partitioned import (
    PartitionLayout,
    PartitionedTable,
    build_hash_layout,
)
from orderloom.sources.scratch import HIGH_COMPRESSION_CODEC, Scratch
from orderloom.streaming.arrivals import clean_stream
from orderloom.streaming.runs import for_each_batch
from orderloom.streaming.sinks import DEFAULT_BUCKETS

_LINE_VALUES = ("seller_id", "price", "freight_value")

DAILY_REVENUE_SCHEMA = {
    "seller_id": "string",
    "landed_date": "date",
    "item_count": "bigint",
    "revenue": MONEY,
}


def keep_seller_totals(
    orders: DataFrame,
    items: DataFrame,
    path: str,
    checkpoint: str,
    buckets: int = DEFAULT_BUCKETS,
) -> PartitionedTable:
    """Maintain totals per order and seller, whether the order or its items arrive first.

    Both streams are appended to a history table in the checkpoint directory, where order rows
    have a null ``order_item_id``. Each batch recomputes its orders from that history, using the
    first version of each row. Totals are replaced, never incremented, so replays are idempotent.
    History and totals are bucketed by order, and a batch reads only the affected buckets.
    """
    spark = orders.sparkSession
    valid_orders_df = orders.filter(ORDER_RULE.is_usable()).select(
        ROW_NO,
        "order_id",
        "customer_id",
        PURCHASED_AT,
        DELIVERED_AT,
        ESTIMATED_DELIVERY,
    )
    valid_items_df = items.filter(ITEM_RULE.is_usable()).select(
        ROW_NO, *ITEM_RULE.key, *_LINE_VALUES
    )
    combined_df = valid_orders_df.unionByName(valid_items_df, allowMissingColumns=True)
    layout = build_hash_layout("order_id", buckets)
    history_schema = {**dict(combined_df.dtypes), "batch_no": "bigint"}
    history = PartitionedTable(spark, f"{checkpoint}/history", history_schema, layout)
    table = PartitionedTable(spark, path, SELLER_TOTALS, layout)

    def deduplicate(df: DataFrame) -> DataFrame:
        return keep_first(repartition_by_order(df), ITEM_RULE.key, "batch_no", ROW_NO)

    def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return anti_join(existing_df, updates_df, SERVING_KEY).unionByName(updates_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history.append(batch_df.withColumn("batch_no", F.lit(batch_id).cast("bigint")))
        # False positives are safe: all of an order's rows pass together, so its total is unchanged.
        history_df = bloom_prefilter(history.read_for(batch_df), batch_df, ["order_id"])
        is_order = F.isnull("order_item_id")
        with Scratch(spark, "totals", HIGH_COMPRESSION_CODEC) as scratch:
            join_inputs = deduplicate(history_df.filter(is_order)), deduplicate(
                history_df.filter(~is_order)
            )
            table.merge(scratch.stage(compute_seller_totals(*join_inputs)), upsert)

    for_each_batch(combined_df, f"{checkpoint}/stream", process_batch)
    return table


def keep_daily_revenue(
    items: DataFrame, path: str, checkpoint: str
) -> PartitionedTable:
    """Maintain item count and revenue per seller and UTC arrival date, ignoring duplicate items.

    Each row records the last batch applied to it, so a replayed batch is not double-counted.
    """
    schema = {**DAILY_REVENUE_SCHEMA, "last_batch": "bigint"}
    layout = PartitionLayout("landed_month", "landed_date", month_of)
    table = PartitionedTable(items.sparkSession, path, schema, layout)
    group_keys = ["seller_id", "landed_date"]

    def apply_increments(existing_df: DataFrame, increments_df: DataFrame) -> DataFrame:
        unapplied_df = increments_df.join(
            existing_df, [*group_keys, "last_batch"], "left_anti"
        )
        return (
            existing_df.unionByName(unapplied_df)
            .groupBy(*group_keys)
            .agg(
                F.sum("item_count").alias("item_count"),
                money_sum("revenue").alias("revenue"),
                F.max("last_batch").alias("last_batch"),
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.withColumn("landed_date", date_in_zone(LANDED_AT))
        increments_df = dated_df.groupBy(*group_keys).agg(
            F.count("*").alias("item_count"),
            money_sum(line_value()).alias("revenue"),
            F.lit(batch_id).cast("bigint").alias("last_batch"),
        )
        table.merge(increments_df, apply_increments)

    for_each_batch(
        clean_stream(items, ITEM_RULE, *_LINE_VALUES, LANDED_AT),
        checkpoint,
        process_batch,
    )
    return table
