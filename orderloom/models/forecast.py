"""Forecast weekly order counts per seller."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.schemas import PURCHASED_AT


def forecast_weekly_orders(
    totals_df: DataFrame,
    start: date,
    horizon_weeks: int = 4,
    half_life_weeks: float = 10,
) -> DataFrame:
    """Return forecast and actual weekly orders from ``start`` for each seller active before it.

    The forecast exponentially smooths ln(1 + orders), which dampens spikes from sale days.
    Weeks without orders add nothing to the weighted sum, and the total weight since a seller's
    first week has a closed form, so two aggregations replace a per-seller date spine.
    """
    decay = 0.5 ** (1 / half_life_weeks)
    week = F.floor(F.datediff(F.to_date(PURCHASED_AT), F.lit(start)) / 7)
    weighted_log_orders = F.when(
        F.col("week") < 0, F.pow(decay, -1 - F.col("week")) * F.log1p("count")
    )
    total_weight = (1 - F.pow(decay, -F.col("first_week"))) / (1 - decay)
    actuals = [
        F.expr(f"SUM(IF(week = {week_offset}, count, 0))")
        for week_offset in range(horizon_weeks)
    ]
    return (
        totals_df.groupBy("seller_id", week.alias("week"))
        .count()
        .groupBy("seller_id")
        .agg(
            F.min("week").alias("first_week"),
            F.sum(weighted_log_orders).alias("weighted"),
            F.array(*actuals).alias("actuals"),
        )
        .filter("first_week < 0")
        .select("*", F.posexplode("actuals").alias("ahead", "actual_orders"))
        .select(
            "seller_id",
            F.date_add(F.lit(start), F.col("ahead") * 7).alias("week_start"),
            "actual_orders",
            F.expm1(F.col("weighted") / total_weight).alias("forecast_orders"),
        )
    )
