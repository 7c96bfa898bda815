"""Impute missing locations and weather so that fewer orders are dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.geo import CELL_COLUMNS, weather_cell
from orderloom.functions.numeric import coordinate_mean
from orderloom.plans.enrichment import DELIVERY_COLUMNS, enrich
from orderloom.plans.flow import OrderFlow
from orderloom.plans.order_times import convert_to_utc
from orderloom.plans.totals import geocode_deliveries
from orderloom.plans.weather import (
    MEASURES,
    filter_complete_readings,
    get_required_weather_days,
)
from orderloom.schemas import CUSTOMER_ZIP, ENRICHED, POINT_ZIP
from orderloom.sources.scratch import stage

ZIP_DIGITS = 5


def _zip_prefixes(zip_code: Column) -> Column:
    return F.array(
        *[F.substring(zip_code, 1, length) for length in range(1, ZIP_DIGITS + 1)]
    )


def estimate_missing_centroids(customers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Estimate missing customer zip centroids from the zips with the longest common prefix.

    Zips that share a prefix are geographically close. Short zips are assumed to have lost
    leading zeros. Non-numeric zips and those with no matching prefix get null coordinates.
    """
    prefix_centroids = (
        centroids.filter(F.col(POINT_ZIP).rlike(rf"\A[0-9]{{{ZIP_DIGITS}}}\z"))
        .withColumn("digits", F.explode(_zip_prefixes(F.col(POINT_ZIP))))
        .groupBy("digits")
        .agg(
            F.length("digits").alias("shared_digits"),
            F.count("*").alias("donor_zips"),
            coordinate_mean("geolocation_lat").alias("latitude"),
            coordinate_mean("geolocation_lng").alias("longitude"),
        )
    )
    unmatched_zips = (
        customers.groupBy(F.col(CUSTOMER_ZIP).alias("zip"))
        .agg(F.count("*").alias("customer_rows"))
        .join(centroids.select(F.col(POINT_ZIP).alias("zip")), "zip", "left_anti")
    )
    is_numeric = F.col("zip").rlike(rf"\A[0-9]{{1,{ZIP_DIGITS}}}\z")
    prefixes = F.when(is_numeric, _zip_prefixes(F.lpad("zip", ZIP_DIGITS, "0")))
    return (
        unmatched_zips.withColumn("digits", F.explode_outer(prefixes))
        # Safe to broadcast: there are at most 111,110 prefixes of one to five digits.
        .join(F.broadcast(prefix_centroids), "digits", "left")
        .groupBy("zip", "customer_rows")
        .agg(
            *[
                F.max_by(name, "shared_digits").alias(name)
                for name in ("shared_digits", "donor_zips", "latitude", "longitude")
            ]
        )
        .fillna(0, ["shared_digits", "donor_zips"])
    )


def impute_weather_from_neighbours(
    required_days: DataFrame, archive: DataFrame, max_offset: int = 2
) -> DataFrame:
    """Impute missing weather from the nearest grid cell with a reading on the same date.

    Donor cells are at most ``max_offset`` cells away on each axis; ties go to the lowest
    latitude, then longitude. Days without a donor are kept with null values.
    """
    readings = filter_complete_readings(archive)
    join_keys = [*CELL_COLUMNS, "weather_date"]
    missing_days = required_days.withColumns(
        weather_cell("latitude", "longitude")
    ).join(readings, join_keys, "left_anti")
    offsets = range(-max_offset, max_offset + 1)
    offsets_by_distance = sorted(
        (dlat**2 + dlon**2, dlat, dlon) for dlat in offsets for dlon in offsets
    )
    neighbours_sql = ", ".join(
        f"STRUCT(cell_lat + {dlat} AS cell_lat, cell_lon + {dlon} AS cell_lon, {rank} AS rank)"
        for rank, (_, dlat, dlon) in enumerate(offsets_by_distance)
    )
    donor_rank = F.when(F.isnotnull("mean_temp"), F.col("rank"))
    return (
        missing_days.selectExpr(
            "zip", "weather_date", f"INLINE(ARRAY({neighbours_sql}))"
        )
        .join(readings, join_keys, "left")
        .groupBy("zip", "weather_date")
        .agg(
            *[
                F.min_by(name, donor_rank).alias(f"donor_{name}")
                for name in CELL_COLUMNS
            ],
            *[F.min_by(name, donor_rank).alias(name) for name in MEASURES],
        )
    )


def enrich_with_estimates(flow: OrderFlow) -> DataFrame:
    """Return the enriched rows plus those recovered by imputation, flagging what was imputed."""
    known_centroids = stage(
        flow.centroids.select(POINT_ZIP, "geolocation_lat", "geolocation_lng")
    )
    imputed_centroids = stage(
        estimate_missing_centroids(flow.customers, known_centroids).filter(
            "donor_zips > 0"
        )
    )
    centroids = known_centroids.union(
        imputed_centroids.select("zip", "latitude", "longitude")
    ).withColumns({"geolocation_city": F.lit(None), "geolocation_state": F.lit(None)})
    geocoded = geocode_deliveries(flow.totals, flow.customers, centroids)
    deliveries = stage(
        convert_to_utc(geocoded, flow.zone, flow.day_zone).select(*DELIVERY_COLUMNS)
    )

    required_days = get_required_weather_days(deliveries)
    archive = flow.tables["weather_days"]
    observed_weather = required_days.withColumns(
        weather_cell("latitude", "longitude")
    ).join(filter_complete_readings(archive), [*CELL_COLUMNS, "weather_date"])
    weather_columns = ("zip", "weather_date", *MEASURES)
    weather = observed_weather.selectExpr(
        *weather_columns, "false AS weather_borrowed"
    ).union(
        impute_weather_from_neighbours(required_days, archive).selectExpr(
            *weather_columns, "true"
        )
    )
    return (
        enrich(deliveries, flow.tables["market_closes"], weather, weather_place=["zip"])
        .join(imputed_centroids.select("zip", "donor_zips"), "zip", "left")
        .selectExpr(
            *ENRICHED,
            "donor_zips IS NOT NULL AS location_estimated",
            "weather_borrowed",
        )
    )
