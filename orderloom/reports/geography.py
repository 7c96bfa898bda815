"""Revenue and shipment reports by location."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.clock import wall_clock_days_between
from orderloom.functions.geo import great_circle_km
from orderloom.functions.numeric import money_sum
from orderloom.operators.joins import lookup_join
from orderloom.operators.ordered import aggregate_with_quantiles
from orderloom.plans.places import geocode_sellers
from orderloom.schemas import (
    DELIVERED_AT,
    LATITUDE,
    LONGITUDE,
    MONEY,
    PURCHASED_AT,
    ORDER_VALUE,
)
from orderloom.sources.scratch import stage


def compute_revenue_rollup(located: DataFrame) -> DataFrame:
    """Roll up revenue and distinct order and seller counts by zip, city, state and grand total.

    Two distinct counts in one rollup would expand each row into twelve, so orders and sellers
    are each pre-aggregated per zip and rolled up separately.
    """
    rollup_level = (
        F.when(F.grouping("delivery_state") == 1, "all")
        .when(F.grouping("delivery_city") == 1, "state")
        .when(F.grouping("zip") == 1, "city")
        .otherwise("zip")
    )
    geo_cols = ("delivery_state", "delivery_city", "zip")
    staged = stage(located.select(*geo_cols, "order_id", "seller_id", ORDER_VALUE))

    def roll_up(key: str, *agg_exprs: Column) -> DataFrame:
        per_zip = staged.groupBy(*geo_cols, key).agg(
            F.sum(ORDER_VALUE).alias(ORDER_VALUE)
        )
        return per_zip.rollup(*geo_cols).agg(
            rollup_level.alias("place_level"), *agg_exprs
        )

    revenue = F.sum(ORDER_VALUE).alias("revenue")
    orders = roll_up(
        "order_id", revenue, F.count_distinct("order_id").alias("order_count")
    )
    sellers = roll_up("seller_id", F.count_distinct("seller_id").alias("seller_count"))
    return (
        orders.unionByName(sellers, allowMissingColumns=True)
        .groupBy("place_level", *geo_cols)
        .agg(
            money_sum("revenue").alias("revenue"),
            *[F.max(name).alias(name) for name in ("order_count", "seller_count")],
        )
    )


def compute_lane_statistics(
    located: DataFrame, sellers: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Compute shipments, revenue, mean distance and median delivery time per shipping lane.

    A lane is a (seller state, delivery state) pair.
    """
    lane_cols = ["seller_state", "delivery_state"]
    shipments = lookup_join(
        located, geocode_sellers(sellers, centroids), "seller_id"
    ).select(
        *lane_cols,
        ORDER_VALUE,
        great_circle_km("seller_lat", "seller_lon", LATITUDE, LONGITUDE).alias("km"),
        wall_clock_days_between(PURCHASED_AT, DELIVERED_AT).alias("days"),
    )
    return aggregate_with_quantiles(
        shipments,
        lane_cols,
        "days",
        {"median_delivery_days": 0.5},
        F.count("*").alias("shipments"),
        money_sum(ORDER_VALUE).alias("revenue"),
        F.avg("km").alias("mean_km"),
    )


def compute_daily_in_transit(located: DataFrame) -> DataFrame:
    """Compute the end-of-day count and value of in-transit shipments per delivery state.

    Each shipment emits a positive delta on its purchase date and a negative one on its delivery
    date. Summing the deltas per day first avoids exploding each shipment into a row per day.
    """
    daily_deltas = (
        located.filter(F.to_date(PURCHASED_AT) < F.to_date(DELIVERED_AT))
        .selectExpr(
            "delivery_state",
            f"STACK(2, DATE({PURCHASED_AT}), 1, {ORDER_VALUE}, DATE({DELIVERED_AT}), -1, -{ORDER_VALUE})"
            " AS (day, shipments, value)",
        )
        .groupBy("delivery_state", "day")
        .agg(F.sum("shipments").alias("shipments"), F.sum("value").alias("value"))
    )
    state_window = Window.partitionBy("delivery_state").orderBy("day")
    running_totals = daily_deltas.withColumns(
        {
            "shipments": F.sum("shipments").over(state_window),
            "value_in_transit": F.sum("value").over(state_window).cast(MONEY),
            "until": F.date_sub(F.lead("day").over(state_window), 1),
        }
    )
    return running_totals.filter("shipments > 0").select(
        "delivery_state",
        F.explode(F.sequence("day", "until")).alias("transit_date"),
        "shipments",
        "value_in_transit",
    )
