"""Reports on deliveries by weather conditions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.clock import elapsed_days
from orderloom.functions.geo import CELL_COLUMNS, weather_cell
from orderloom.operators.ordered import aggregate_with_quantiles
from orderloom.quality.ranges import PLAUSIBLE
from orderloom.schemas import (
    DELIVERED_AT,
    LATITUDE,
    LONGITUDE,
    PURCHASED_AT,
    PRECIPITATION,
    TEMPERATURE,
)

RAINY_MM, HEAVY_RAIN_MM = 1, 10
MILD_CELSIUS, HOT_CELSIUS = 18, 26

# Range join bin size, roughly the duration of a typical delivery.
_BIN_DAYS = 16


def assign_weather_bands(enriched: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Derive weather bands and delivery time (``days``), dropping deliveries before purchase."""
    rain = F.col(PRECIPITATION)
    temperature = F.col(TEMPERATURE)
    rain_band = F.when(rain < RAINY_MM, "dry").when(rain < HEAVY_RAIN_MM, "light")
    temp_band = F.when(temperature < MILD_CELSIUS, "cool").when(
        temperature < HOT_CELSIUS, "mild"
    )
    return enriched.select(
        *passthrough_cols,
        rain_band.otherwise("heavy").alias("rain_band"),
        temp_band.otherwise("hot").alias("temp_band"),
        elapsed_days(PURCHASED_AT, DELIVERED_AT).alias("days"),
    ).filter("days >= 0")


def summarize_delivery_time_by_band(enriched: DataFrame) -> DataFrame:
    """Compute mean, median and 90th percentile delivery time per rain and temperature band."""
    return aggregate_with_quantiles(
        assign_weather_bands(enriched),
        ["rain_band", "temp_band"],
        "days",
        {"median_days": 0.5, "p90_days": 0.9},
        F.count("*").alias("shipments"),
        F.avg("days").alias("mean_days"),
    )


def _date_bin(date_col: str) -> Column:
    return F.floor(F.unix_date(date_col) / _BIN_DAYS)


def compute_rain_in_transit(located: DataFrame, archive: DataFrame) -> DataFrame:
    """Aggregate plausible rainfall readings per order and delivery zip, purchase through delivery.

    The range join runs as an equi-join on grid cell and date bin, so each order is compared with
    a few weeks of readings instead of its cell's full history. Bins are clamped to the archive's
    date range, so a mistyped date cannot generate an excessive number of them.
    """
    transit_periods = (
        located.withColumns(weather_cell(LATITUDE, LONGITUDE))
        .selectExpr(
            "order_id",
            "zip",
            *CELL_COLUMNS,
            f"DATE({PURCHASED_AT}) AS first",
            f"DATE({DELIVERED_AT}) AS last",
        )
        .distinct()
    )
    readings = archive.filter(PLAUSIBLE[PRECIPITATION].allows("precipitation")).select(
        *[F.col(name).alias(f"reading_{name}") for name in CELL_COLUMNS],
        _date_bin("weather_date").alias("reading_bin"),
        "weather_date",
        "precipitation",
    )
    min_bin, max_bin = (
        readings.agg(F.min("reading_bin"), F.max("reading_bin")).fillna(0).first()
    )
    start_bin = F.greatest(_date_bin("first"), F.lit(min_bin))
    end_bin = F.least(_date_bin("last"), F.lit(max_bin))
    bins = F.when(start_bin <= end_bin, F.sequence(start_bin, end_bin))
    join_condition = F.expr(
        "cell_lat = reading_cell_lat AND cell_lon = reading_cell_lon AND bin = reading_bin"
        " AND weather_date BETWEEN first AND last"
    )
    return (
        transit_periods.withColumn("bin", F.explode_outer(bins))
        .join(readings, join_condition, "left")
        .groupBy(*transit_periods.columns)
        .agg(
            F.expr("GREATEST(DATEDIFF(last, first) + 1, 0) AS transit_days"),
            F.expr("INT(COUNT(precipitation)) AS observed_days"),
            F.expr(f"INT(COUNT_IF(precipitation >= {RAINY_MM})) AS rainy_days"),
            F.sum("precipitation").alias("total_rain"),
            F.max("precipitation").alias("max_rain"),
        )
        .drop(*CELL_COLUMNS, "first", "last")
    )
