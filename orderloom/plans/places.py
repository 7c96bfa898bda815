"""The zip dimension: centroids used to geocode customers and sellers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numeric import coordinate_mean
from orderloom.functions.text import normalize_name
from orderloom.operators.joins import lookup_join
from orderloom.plans.cleaning import POINT_RULE
from orderloom.schemas import POINT_ZIP, ROW_NO, SELLER_ZIP


def select_positions(points: DataFrame) -> DataFrame:
    """Select ``row_no``, ``zip``, ``latitude`` and ``longitude`` from geolocation points."""
    return points.selectExpr(
        ROW_NO,
        f"{POINT_ZIP} AS zip",
        "geolocation_lat AS latitude",
        "geolocation_lng AS longitude",
    )


def compute_zip_centroids(points: DataFrame) -> DataFrame:
    """Aggregate valid points by zip: mean position, first city, first non-null state and count.

    The input may be raw or cleaned, batch or streaming. The city is normalized after grouping,
    once per zip instead of once per point.
    """
    row_no_with_state = F.when(F.isnotnull("geolocation_state"), F.col(ROW_NO))
    return (
        points.filter(POINT_RULE.is_usable())
        .groupBy(POINT_ZIP)
        .agg(
            coordinate_mean("geolocation_lat").alias("geolocation_lat"),
            coordinate_mean("geolocation_lng").alias("geolocation_lng"),
            normalize_name(F.min_by("geolocation_city", ROW_NO)).alias(
                "geolocation_city"
            ),
            F.min_by("geolocation_state", row_no_with_state).alias("geolocation_state"),
            F.count("*").alias("point_count"),
        )
    )


def geocode_sellers(sellers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return ``seller_lat``, ``seller_lon`` and ``seller_state`` for sellers with a known zip."""
    addresses = sellers.withColumnRenamed(SELLER_ZIP, POINT_ZIP)
    return lookup_join(addresses, centroids, POINT_ZIP).selectExpr(
        "seller_id",
        "geolocation_lat AS seller_lat",
        "geolocation_lng AS seller_lon",
        "geolocation_state AS seller_state",
    )
