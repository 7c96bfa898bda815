"""Approximate counts and quantiles for capacity planning and data quality thresholds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.clock import month_of
from orderloom.operators.joins import lookup_join
from orderloom.operators.sketches import distinct_sketch
from orderloom.schemas import CUSTOMER_ZIP, DELIVERED_AT, PURCHASED_AT, ORDER_VALUE

_QUANTILES = {"p01": 0.01, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The maximum rank error is the row count divided by this value.
_QUANTILE_ACCURACY = 2000


def estimate_seller_reach(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Count delivered items and estimate distinct customers and products per seller."""
    return (
        lookup_join(items, orders.select("order_id", "customer_id"), "order_id")
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("item_count"),
            F.hll_sketch_estimate(distinct_sketch("customer_id")).alias(
                "approx_customers"
            ),
            F.hll_sketch_estimate(distinct_sketch("product_id")).alias(
                "approx_products"
            ),
        )
    )


def estimate_value_quantiles(totals: DataFrame) -> DataFrame:
    """Estimate order value quantiles per local purchase month, plus an overall 'all' row."""
    quantiles = F.percentile_approx(
        ORDER_VALUE, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    order_values = totals.select(month_of(PURCHASED_AT).alias("month"), ORDER_VALUE)
    # The aggregates ignore this null row, but it guarantees an 'all' row for empty input.
    null_row = totals.sparkSession.range(1).select(F.lit(None), F.lit(None))
    return (
        order_values.union(null_row)
        .select(
            F.explode(F.array("month", F.lit("all"))).alias("purchase_month"),
            ORDER_VALUE,
        )
        .filter(F.isnotnull("purchase_month"))
        .groupBy("purchase_month")
        .agg(
            F.count(ORDER_VALUE).alias("row_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def estimate_weather_demand(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate the distinct zips and zip-days that need weather data, by local purchase month.

    Cumulative estimates merge the monthly HLL sketches in a window over one row per month.
    """
    monthly_sketches = (
        lookup_join(
            orders,
            customers.groupBy("customer_id", CUSTOMER_ZIP).count(),
            "customer_id",
        )
        .withColumn("day", F.to_date(DELIVERED_AT))
        .groupBy(month_of(PURCHASED_AT).alias("purchase_month"))
        .agg(
            F.sum("count").alias("lookups"),
            distinct_sketch(CUSTOMER_ZIP).alias("zips"),
            distinct_sketch(CUSTOMER_ZIP, "day").alias("zip_days"),
        )
    )

    def estimate_cumulative(sketch: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(sketch).over(Window.orderBy("purchase_month"))
        )

    return monthly_sketches.select(
        "purchase_month",
        "lookups",
        F.hll_sketch_estimate("zip_days").alias("approx_zip_days"),
        estimate_cumulative("zips").alias("approx_zips_to_date"),
        estimate_cumulative("zip_days").alias("approx_zip_days_to_date"),
    )
