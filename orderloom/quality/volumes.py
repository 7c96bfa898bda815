"""Row count checks: reconciliation between stages and daily volume anomaly detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.clock import LOCAL_ZONE, date_in_zone, month_of
from orderloom.operators.frames import union_all
from orderloom.schemas import PURCHASED_AT, SERVING_KEY


def reconcile_stages(
    orders: DataFrame,
    totals: DataFrame,
    located: DataFrame,
    enriched: DataFrame,
    time_zone: str = LOCAL_ZONE,
    min_retention_percent: int = 90,
) -> DataFrame:
    """Count each stage's rows per local purchase month and check for row loss and duplicates."""
    wall_clock_month = month_of(PURCHASED_AT).alias("purchase_month")
    local_month = month_of(date_in_zone(PURCHASED_AT, time_zone)).alias(
        "purchase_month"
    )
    counts_by_stage = {
        "order_rows": orders.groupBy(wall_clock_month).count(),
        "total_rows": totals.groupBy(wall_clock_month).count(),
        "located_rows": located.groupBy(wall_clock_month).count(),
        "enriched_rows": enriched.groupBy(local_month, *SERVING_KEY).count(),
    }
    counts = union_all(
        df.select("purchase_month", F.lit(name).alias("stage"), "count")
        for name, df in counts_by_stage.items()
    )
    return (
        counts.groupBy("purchase_month")
        .agg(
            *[
                F.expr(f"SUM(IF(stage = '{name}', count, 0)) AS {name}")
                for name in counts_by_stage
            ],
            F.expr("COUNT_IF(stage = 'enriched_rows') AS enriched_keys"),
        )
        .selectExpr(
            "*",
            f"100 * enriched_keys >= {min_retention_percent} * total_rows AS loss_ok",
            "enriched_rows = enriched_keys AS repeats_ok",
        )
    )


def daily_volume(
    orders: DataFrame, history_days: int = 28, factor: float = 2
) -> DataFrame:
    """Compare each day's order count with the trailing median, including days with no orders.

    A day is flagged 'high' or 'low' if it deviates by more than a factor of ``factor``. The
    unpartitioned windows only process one row per calendar day.
    """
    date_window = Window.orderBy("purchase_date")
    trailing_window = date_window.rowsBetween(-history_days, -1)
    gap_end_date = F.date_sub(F.lead("purchase_date").over(date_window), 1)
    daily_counts = (
        orders.groupBy(F.to_date(PURCHASED_AT).alias("purchase_date"))
        .count()
        .withColumn("until", F.coalesce(gap_end_date, "purchase_date"))
        .select(
            "count",
            F.posexplode(F.sequence("purchase_date", "until")).alias("offset", "day"),
        )
        .selectExpr("day AS purchase_date", "IF(offset = 0, count, 0) AS order_count")
    )
    history = F.sort_array(F.collect_list("order_count").over(trailing_window))
    median = (
        F.get("history", (history_days - 1) // 2) + F.get("history", history_days // 2)
    ) / 2
    volume_status = (
        F.when(F.isnull("expected"), "unknown")
        .when(F.col("order_count") > F.col("expected") * factor, "high")
        .when(F.col("order_count") * factor < F.col("expected"), "low")
        .otherwise("ok")
    )
    return (
        daily_counts.withColumn("history", history)
        .withColumn("expected", F.when(F.size("history") == history_days, median))
        .select(
            "purchase_date", "order_count", "expected", volume_status.alias("verdict")
        )
    )
