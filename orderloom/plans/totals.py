"""Compute per-seller totals of delivered orders and geocode their delivery locations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numeric import money_sum
from orderloom.operators.joins import lookup_join, salted_join
from orderloom.schemas import (
    CUSTOMER_ZIP,
    DELIVERED_AT,
    LATITUDE,
    LONGITUDE,
    POINT_ZIP,
    ESTIMATED_DELIVERY,
    PURCHASED_AT,
    ORDER_VALUE,
)


def line_value() -> Column:
    """Return price plus freight. Null if freight is missing, so sums exclude the whole line."""
    return F.expr("price + freight_value")


def repartition_by_order(df: DataFrame) -> DataFrame:
    """Repartition by ``order_id`` so that cleaning and aggregation share one shuffle."""
    return df.repartition("order_id")


def compute_seller_totals(
    orders: DataFrame, items: DataFrame, *item_aggregates: Column
) -> DataFrame:
    """Total the cleaned items per order and seller, for cleaned orders that have a customer.

    Items are aggregated before the join, so even a very large order joins as one row per
    seller. ``item_aggregates`` are computed over the same lines. An input that is already
    partitioned by ``order_id``, as freshly cleaned orders are, is not shuffled again.
    """
    seller_totals = items.groupBy("order_id", "seller_id").agg(
        money_sum(line_value()).alias(ORDER_VALUE), *item_aggregates
    )
    orders_with_customer = orders.filter(F.isnotnull("customer_id")).select(
        "order_id", "customer_id", PURCHASED_AT, DELIVERED_AT, ESTIMATED_DELIVERY
    )
    return seller_totals.join(orders_with_customer, "order_id")


def geocode_deliveries(
    df: DataFrame, customers: DataFrame, centroids: DataFrame, repeats: bool = True
) -> DataFrame:
    """Geocode rows by customer zip, once per matching customer row whose zip has a centroid.

    Adds ``zip``, the delivery coordinates, ``delivery_city`` and ``delivery_state``. If
    ``repeats`` is false, customer addresses are deduplicated and ``address_count`` holds the
    number of distinct zips per customer.
    """
    addresses = customers.selectExpr("customer_id", f"{CUSTOMER_ZIP} AS zip")
    zip_locations = centroids.selectExpr(
        f"{POINT_ZIP} AS zip",
        f"geolocation_lat AS {LATITUDE}",
        f"geolocation_lng AS {LONGITUDE}",
        "geolocation_city AS delivery_city",
        "geolocation_state AS delivery_state",
    )
    if repeats:
        return lookup_join(
            salted_join(df, addresses, "customer_id"), zip_locations, "zip"
        )
    distinct_addresses = (
        addresses.groupBy("customer_id")
        .agg(F.collect_set("zip").alias("zips"))
        .selectExpr(
            "customer_id", "SIZE(zips) AS address_count", "EXPLODE(zips) AS zip"
        )
    )
    return lookup_join(
        df, lookup_join(distinct_addresses, zip_locations, "zip"), "customer_id"
    )
