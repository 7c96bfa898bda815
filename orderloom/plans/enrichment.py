"""Enrich geocoded totals with the market close and delivery weather."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.geo import CELL_COLUMNS, weather_cell
from orderloom.plans.market import with_latest_close
from orderloom.plans.weather import filter_complete_readings
from orderloom.schemas import (
    MARKET_CLOSE,
    LATITUDE,
    LOCATED,
    LONGITUDE,
    PRECIPITATION,
    TEMPERATURE,
)
from orderloom.sources.tables import Tables

CloseRule = Callable[[DataFrame, DataFrame], DataFrame]

# Delivery columns required for enrichment.
DELIVERY_COLUMNS = (*LOCATED, "zip", "purchase_date", "weather_date")


def enrich(
    deliveries: DataFrame,
    market_closes: DataFrame,
    weather: DataFrame,
    with_close: CloseRule = with_latest_close,
    weather_place: Sequence[str] = CELL_COLUMNS,
) -> DataFrame:
    """Add market close, temperature and precipitation, dropping rows missing any of them.

    Args:
        deliveries: geocoded totals after ``convert_to_utc``.
        market_closes: closing prices, one row per ``trade_date``.
        weather: temperature and precipitation, at most one row per location and
            ``weather_date``. Spark broadcasts it only if it is under the session's threshold.
        with_close: the function that adds the close and handles non-trading days.
        weather_place: the location join keys in ``weather``: the grid cell or a zip.
    """
    return (
        with_close(deliveries, market_closes)
        .filter(F.isnotnull("close_price"))
        .withColumns(weather_cell(LATITUDE, LONGITUDE))
        .join(filter_complete_readings(weather), [*weather_place, "weather_date"])
        .withColumnsRenamed(
            {
                "close_price": MARKET_CLOSE,
                "mean_temp": TEMPERATURE,
                "precipitation": PRECIPITATION,
            }
        )
    )


def enrich_from_archives(
    deliveries: DataFrame, archives: Tables, with_close: CloseRule = with_latest_close
) -> DataFrame:
    """Enrich deliveries from the stored ``market_closes`` and ``weather_days`` tables."""
    return enrich(
        deliveries, archives["market_closes"], archives["weather_days"], with_close
    )
