"""Daily market data providers.

A provider takes an inclusive start date and an exclusive end date, and returns the ``trade_date``
and ``close_price`` of each trading day in that range.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

MarketProvider = Callable[[date, date], DataFrame]

# Ticker symbol of the S&P 500 index.
DEFAULT_SYMBOL = "^GSPC"


@dataclass(frozen=True)
class ArchiveMarketProvider:
    """Reads closing prices from a stored series, without network access."""

    closes: DataFrame

    def __call__(self, start: date, end: date) -> DataFrame:
        return self.closes.filter(
            f"trade_date >= DATE '{start}' AND trade_date < DATE '{end}'"
        )


@dataclass(frozen=True)
class LiveMarketProvider:
    """Fetches Yahoo Finance closing prices in one call, using the optional ``yfinance`` package."""

    spark: SparkSession
    symbol: str = DEFAULT_SYMBOL

    def __call__(self, start: date, end: date) -> DataFrame:
        try:
            import yfinance
        except ImportError as error:
            raise RuntimeError(
                "live market data needs the 'live' extra (yfinance)"
            ) from error
        closes = yfinance.Ticker(self.symbol).history(start=start, end=end)["Close"]
        columns = {
            "trade_date": pa.array(
                [timestamp.date() for timestamp in closes.index], pa.date32()
            ),
            "close_price": pa.array(closes.tolist(), pa.float64()),
        }
        return self.spark.createDataFrame(pa.table(columns))
