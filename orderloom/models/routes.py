"""Shipping distance from seller to customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.geo import great_circle_km
from orderloom.operators.joins import lookup_join
from orderloom.plans.flow import OrderFlow
from orderloom.plans.places import geocode_sellers
from orderloom.schemas import CUSTOMER_ZIP, POINT_ZIP
from orderloom.sources.scratch import stage


def with_distance(df: DataFrame, flow: OrderFlow) -> DataFrame:
    """Add ``km``, the great-circle distance from ``seller_id`` to ``customer_id``.

    If the distance is unknown, ``km`` is 0 and ``km_unknown`` is 1. No rows are dropped or
    duplicated: a customer with several zip codes is located at the mean of their centroids.
    """
    centroids = stage(flow.centroids)
    addresses = flow.customers.withColumnRenamed(CUSTOMER_ZIP, POINT_ZIP)
    customer_locations = (
        lookup_join(addresses, centroids, POINT_ZIP)
        .groupBy("customer_id")
        .agg(
            F.avg("geolocation_lat").alias("home_lat"),
            F.avg("geolocation_lng").alias("home_lon"),
        )
    )
    km = great_circle_km("seller_lat", "seller_lon", "home_lat", "home_lon")
    return (
        lookup_join(df, customer_locations, "customer_id", "left")
        .transform(
            lookup_join, geocode_sellers(flow.sellers, centroids), "seller_id", "left"
        )
        .withColumn("km", km)
        .selectExpr(
            *df.columns, "COALESCE(km, 0) AS km", "INT(km IS NULL) AS km_unknown"
        )
    )
