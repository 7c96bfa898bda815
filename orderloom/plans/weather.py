"""Delivery weather: required locations and dates, complete readings and request planning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numeric import are_present
from orderloom.schemas import LATITUDE, LONGITUDE, WEATHER_DAYS

MEASURES = ("mean_temp", "precipitation")
LOCATION_COLUMNS = ("zip", "latitude", "longitude")


def filter_complete_readings(weather: DataFrame) -> DataFrame:
    """Return the weather rows that have both temperature and precipitation."""
    return weather.filter(are_present(WEATHER_DAYS, *MEASURES))


def get_required_weather_days(deliveries: DataFrame) -> DataFrame:
    """Return one row per location and ``weather_date``, with its row count as ``lookups``."""
    return (
        deliveries.withColumnsRenamed({LATITUDE: "latitude", LONGITUDE: "longitude"})
        .groupBy(*LOCATION_COLUMNS, "weather_date")
        .agg(F.count("*").alias("lookups"))
    )


def plan_requests(required_days: DataFrame) -> DataFrame:
    """Batch the required days into one request per location, spanning all its dates.

    Days from ``get_required_weather_days`` are already distinct, so the collected list is
    bounded by the date range even for the busiest zip.
    """
    return required_days.groupBy(*LOCATION_COLUMNS).agg(
        F.min("weather_date").alias("start_date"),
        F.max("weather_date").alias("end_date"),
        F.sort_array(F.collect_list("weather_date")).alias("wanted_dates"),
        F.sum("lookups").alias("lookups"),
    )
