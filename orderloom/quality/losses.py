"""Report the orders and item values that the flow drops, and why."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.geo import CELL_COLUMNS, weather_cell
from orderloom.functions.numeric import money_sum
from orderloom.operators.dedup import keep_first
from orderloom.operators.joins import lookup_join
from orderloom.plans.cleaning import ITEM_RULE, ORDER_RULE, is_delivered
from orderloom.plans.flow import OrderFlow
from orderloom.plans.market import with_latest_close
from orderloom.plans.order_times import has_unambiguous_times, with_instants
from orderloom.plans.totals import compute_seller_totals
from orderloom.plans.weather import filter_complete_readings
from orderloom.schemas import CUSTOMER_ZIP, POINT_ZIP, ROW_NO, ORDER_VALUE


def find_dropped_orders(flow: OrderFlow) -> DataFrame:
    """Return each order id missing from the enriched rows, with the first step that drops it.

    Replays the flow's joins as left joins on each order's highest-priority row: valid first,
    then delivered, then any other. If the customer has several addresses, the one that passes
    the most steps determines the result.
    """
    priority = F.when(ORDER_RULE.is_usable(), 2).when(is_delivered(), 1).otherwise(0)
    prioritized_orders = (
        flow.tables["raw_orders"]
        .filter(F.isnotnull("order_id"))
        .withColumn("promise", priority)
    )
    orders = keep_first(prioritized_orders, ["order_id"], F.desc("promise"), ROW_NO)
    items = flow.tables["raw_order_items"].filter(ITEM_RULE.is_usable())
    orders_with_items = (
        items.select("order_id").distinct().withColumn("has_items", F.lit(True))
    )
    addresses = flow.customers.withColumnRenamed(CUSTOMER_ZIP, POINT_ZIP).distinct()
    cells = flow.centroids.withColumns(
        weather_cell("geolocation_lat", "geolocation_lng")
    )
    joined = (
        orders.join(orders_with_items, "order_id", "left")
        .join(addresses, "customer_id", "left")
        .transform(lookup_join, cells, POINT_ZIP, "left")
        .withColumn("has_definite_times", has_unambiguous_times(flow.zone))
        .transform(with_instants, flow.zone, flow.day_zone)
        .transform(with_latest_close, flow.tables["market_closes"])
        .join(
            filter_complete_readings(flow.tables["weather_days"]),
            [*CELL_COLUMNS, "weather_date"],
            "left",
        )
    )
    drop_conditions = {
        "not_delivered": "promise = 0",
        "missing_time": "promise = 1",
        "no_items": "has_items IS NULL",
        "no_customer": f"{POINT_ZIP} IS NULL",
        "no_location": "cell_lat IS NULL",
        "clock_change": "NOT has_definite_times",
        "no_close": "close_price IS NULL",
        "no_weather": "mean_temp IS NULL",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN {step}"
        for step, condition in enumerate(drop_conditions.values())
    )
    return (
        joined.groupBy("order_id")
        .agg(
            F.expr(
                f"MAX(CASE {when_clauses} ELSE {len(drop_conditions)} END) AS steps_passed"
            )
        )
        .filter(F.col("steps_passed") < len(drop_conditions))
        .select(
            "order_id",
            F.get(F.lit(list(drop_conditions)), "steps_passed").alias("reason"),
        )
    )


def summarize_missing_freight(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Summarize, per seller, the item prices omitted from the totals due to missing freight."""
    totals = compute_seller_totals(
        orders,
        items,
        F.expr("COUNT_IF(freight_value IS NULL) AS without_freight"),
        F.expr("COUNT(freight_value) AS with_freight"),
        F.expr("SUM(price) FILTER (WHERE freight_value IS NULL) AS omitted_price"),
    )
    return (
        totals.groupBy("seller_id")
        .agg(
            F.sum("without_freight").alias("items_affected"),
            money_sum("omitted_price").alias("omitted_price"),
            F.expr("COUNT_IF(without_freight > 0) AS orders_affected"),
            F.expr("COUNT_IF(with_freight = 0) AS orders_zeroed"),
            money_sum(ORDER_VALUE).alias("reported_value"),
        )
        .filter("items_affected > 0")
    )
