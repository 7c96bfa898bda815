"""Two strategies for filling the market close on non-trading days: as-of and forward fill."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.numeric import are_present, nan_to_null
from orderloom.operators.joins import asof_join
from orderloom.schemas import MARKET_CLOSES

LOOK_BACK_DAYS = 90


def with_latest_close(
    rows: DataFrame, closes: DataFrame, look_back_days: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Add ``trade_date`` and ``close_price`` from the latest close as of ``purchase_date``."""
    valid_closes = closes.select(*MARKET_CLOSES).filter(
        are_present(MARKET_CLOSES, "close_price")
    )
    return asof_join(rows, "purchase_date", valid_closes, "trade_date", look_back_days)


def forward_fill_closes(rows: DataFrame, closes: DataFrame) -> DataFrame:
    """Return one close per purchase date, forward-filled in CSV export order.

    The export is sorted by order id, so a non-trading day takes the close of the preceding
    trading day in the export, which may be a future date. Use ``with_latest_close`` for a
    chronological lookup.

    The unpartitioned window processes one row per calendar day, regardless of order volume.
    """
    purchase_days = rows.groupBy("purchase_date").agg(
        F.min("order_id").alias("first_order_id"), F.count("*").alias("order_count")
    )
    quotes = closes.select(
        F.col("trade_date").alias("purchase_date"),
        F.struct(
            F.col("trade_date").alias("source_date"),
            nan_to_null("close_price").alias("close_price"),
        ).alias("quote"),
    )
    fill_window = Window.orderBy("first_order_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        purchase_days.join(quotes, "purchase_date", "left")
        .withColumn("quote", F.last("quote", ignorenulls=True).over(fill_window))
        .select(*purchase_days.columns, "quote.*")
        .withColumn(
            "from_future", F.expr("COALESCE(source_date > purchase_date, false)")
        )
    )


def with_carried_close(rows: DataFrame, closes: DataFrame) -> DataFrame:
    """Add ``close_price`` from ``forward_fill_closes``. Reads ``rows`` twice."""
    daily_closes = forward_fill_closes(rows, closes).select(
        "purchase_date", "close_price"
    )
    return rows.join(F.broadcast(daily_closes), "purchase_date", "left")


CLOSE_RULES = {"carried": with_carried_close, "latest": with_latest_close}
