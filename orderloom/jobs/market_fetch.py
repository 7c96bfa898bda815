"""Fetch and store the market closing prices needed for a set of purchases."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numeric import nan_to_null
from orderloom.operators.frames import empty_frame
from orderloom.schemas import MARKET_CLOSES
from orderloom.sources.market_providers import MarketProvider
from orderloom.sources.scratch import materialize


def land_series(
    purchases_df: DataFrame,
    provider: MarketProvider,
    path: str,
    look_back_days: int = 0,
) -> DataFrame:
    """Fetch, store and return closing prices for the ``purchase_date`` range, in one request.

    The range starts ``look_back_days`` before the first purchase. If there are no purchases,
    no request is made and the result is empty.
    """
    unix_day = F.unix_date("purchase_date")
    min_day, max_day = purchases_df.agg(F.min(unix_day), F.max(unix_day)).first()
    if min_day is None:
        return materialize(empty_frame(purchases_df.sparkSession, MARKET_CLOSES), path)
    closes_df = provider(
        _clamped_date_from_unix_day(min_day - look_back_days),
        _clamped_date_from_unix_day(max_day + 1),
    )
    return materialize(
        closes_df.select("trade_date", nan_to_null("close_price").alias("close_price")),
        path,
    )


def _clamped_date_from_unix_day(unix_day: int) -> date:
    """Convert days since the Unix epoch to a date, clamped to ``[date.min, date.max]``."""
    ordinal = date(1970, 1, 1).toordinal() + unix_day
    return date.fromordinal(
        min(max(ordinal, date.min.toordinal()), date.max.toordinal())
    )
