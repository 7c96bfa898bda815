"""Seller performance reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.clock import month_of, wall_clock_days_between
from orderloom.functions.numeric import clamp, money_sum
from orderloom.operators.ordered import with_running_total
from orderloom.quality.ranges import PLAUSIBLE
from orderloom.schemas import (
    MARKET_CLOSE,
    DELIVERED_AT,
    MONEY,
    ESTIMATED_DELIVERY,
    PURCHASED_AT,
    ORDER_VALUE,
)


def build_monthly_scorecard(totals: DataFrame, sellers: DataFrame) -> DataFrame:
    """Compute order, customer, revenue and delivery metrics per seller and local purchase month."""
    monthly = totals.groupBy(
        "seller_id", F.trunc(F.to_date(PURCHASED_AT), "month").alias("month")
    ).agg(
        F.count("*").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        money_sum(ORDER_VALUE).alias("revenue"),
        F.avg(wall_clock_days_between(PURCHASED_AT, DELIVERED_AT)).alias(
            "mean_delivery_days"
        ),
        F.count_if(F.to_date(DELIVERED_AT) > F.col(ESTIMATED_DELIVERY)).alias(
            "late_orders"
        ),
    )
    seller_window = Window.partitionBy("seller_id").orderBy("month")
    is_consecutive = F.lag("month").over(seller_window) == F.add_months("month", -1)
    revenue_change = F.when(
        is_consecutive, F.col("revenue") - F.lag("revenue").over(seller_window)
    )
    return monthly.join(sellers, "seller_id", "left").select(
        "seller_id",
        month_of("month").alias("purchase_month"),
        "seller_city",
        *monthly.columns[2:],
        revenue_change.cast(MONEY).alias("revenue_change"),
    )


def get_top_sellers_by_state(located: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` sellers by revenue in each delivery state.

    Spark pushes the rank limit into every map task, which avoids shuffling all of a state's
    sellers to a single task.
    """
    rank = F.row_number().over(
        Window.partitionBy("delivery_state").orderBy(F.desc("revenue"), "seller_id")
    )
    return (
        located.groupBy("delivery_state", "seller_id")
        .agg(
            money_sum(ORDER_VALUE).alias("revenue"),
            F.count_distinct("order_id").alias("order_count"),
        )
        .select(
            "delivery_state",
            rank.alias("seller_rank"),
            "seller_id",
            "revenue",
            "order_count",
        )
        .filter(F.col("seller_rank") <= top_n)
    )


def compute_rolling_revenue(
    totals: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute each seller's daily, rolling and cumulative revenue.

    ``window_days`` lists the trailing window lengths in calendar days. The windows run over daily
    aggregates, so even the largest seller's partition has at most one row per day.
    """
    daily = totals.groupBy(
        "seller_id", F.to_date(PURCHASED_AT).alias("purchase_date")
    ).agg(money_sum(ORDER_VALUE).alias("revenue"))
    seller_window = Window.partitionBy("seller_id").orderBy("day_no")
    frame_starts = {f"revenue_{days}d": 1 - days for days in window_days}
    frame_starts["revenue_to_date"] = Window.unboundedPreceding
    sums = {
        name: F.sum("revenue").over(seller_window.rangeBetween(start, 0)).cast(MONEY)
        for name, start in frame_starts.items()
    }
    return (
        daily.withColumn("day_no", F.unix_date("purchase_date"))
        .withColumns(sums)
        .drop("day_no")
    )


def compute_revenue_concentration(
    totals: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank sellers by revenue and assign ABC tiers by the cumulative share of higher ranks."""
    revenues = totals.groupBy("seller_id").agg(money_sum(ORDER_VALUE).alias("revenue"))
    ranked = with_running_total(revenues, [F.desc("revenue"), "seller_id"], "revenue")
    scaled_preceding_total = 100 * (F.col("running_total") - F.col("revenue")).cast(
        MONEY
    )
    grand_total = F.col("grand_total").cast(MONEY)
    tier = (
        F.when(scaled_preceding_total < a_percent * grand_total, "A")
        .when(scaled_preceding_total < b_percent * grand_total, "B")
        .otherwise("C")
    )
    return ranked.select(
        "seller_id",
        "revenue",
        F.col("rank").alias("seller_rank"),
        F.col("running_total").cast(MONEY).alias("cumulative_revenue"),
        tier.alias("tier"),
    )


def compute_market_correlation(enriched: DataFrame, min_days: int = 10) -> DataFrame:
    """Compute the Pearson correlation of each seller's daily revenue with the market close.

    Rows whose close is outside the plausible range are excluded.
    """
    daily = (
        enriched.filter(PLAUSIBLE[MARKET_CLOSE].allows(MARKET_CLOSE))
        .groupBy("seller_id", "purchase_date")
        .agg(
            F.sum(ORDER_VALUE).cast("double").alias("revenue"),
            F.min(MARKET_CLOSE).alias("close"),
        )
    )
    both_have_variance = F.expr(
        "MIN(revenue) < MAX(revenue) AND MIN(close) < MAX(close)"
    )
    # In ANSI mode, corr() raises for a constant series even when its result is not used.
    pearson = F.try_divide(
        F.covar_pop("revenue", "close"), F.stddev_pop("revenue") * F.stddev_pop("close")
    )
    return (
        daily.groupBy("seller_id")
        .agg(
            F.count("*").alias("day_count"),
            F.avg("revenue").alias("mean_revenue"),
            F.avg("close").alias("mean_close"),
            F.when(both_have_variance, clamp(pearson, -1.0, 1.0)).alias("correlation"),
        )
        .filter(F.col("day_count") >= min_days)
    )
