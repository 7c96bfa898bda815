"""Query entry points that run the models on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.clock import utc_midnight
from orderloom.functions.numeric import all_of
from orderloom.models import delivery, forecast, freight, medians, spellings, zones
from orderloom.models.delivery_effects import estimate_seller_effects
from orderloom.models.seller_groups import group_sellers
from orderloom.operators.least_squares import fit_per_group
from orderloom.plans.flow import OrderFlow
from orderloom.plans.places import select_positions
from orderloom.schemas import MARKET_CLOSE, PRECIPITATION, TEMPERATURE, ORDER_VALUE
from orderloom.sources.tables import Tables

# Models are trained on data known before this date and evaluated on data from this date on.
HOLDOUT_START = date(2018, 7, 1)
FORECAST_START = date(2018, 10, 1)


def zip_geometric_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geometric median of each zip code's points, which is robust to outliers."""
    return medians.compute_geometric_medians(
        select_positions(OrderFlow.read(spark, data_dir).points)
    )


def delivery_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster address points into 24 zones so that weather can be requested per zone."""
    return zones.fit_kmeans_zones(
        select_positions(OrderFlow.read(spark, data_dir).points)
    )


def delivery_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group grid cells with many deliveries into contiguous hotspots."""
    return zones.find_hotspots(
        OrderFlow.read(spark, data_dir).without_repeats().located
    )


def seller_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sellers connected by shared orders as candidates for combined shipping."""
    return group_sellers(OrderFlow.read(spark, data_dir).items)


def city_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map city spellings that still differ after normalisation to a canonical name."""
    return spellings.group_city_spellings(Tables(spark, data_dir)["raw_geolocation"])


def seller_delivery_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each seller's effect on delivery days, controlling for destination and weather."""
    return estimate_seller_effects(OrderFlow.read(spark, data_dir).enriched)


def predict_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual delivery days for the holdout orders."""
    return delivery.predict_days(OrderFlow.read(spark, data_dir), HOLDOUT_START)


def predict_late_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout order's predicted risk of late delivery and its actual outcome."""
    return delivery.predict_lateness(OrderFlow.read(spark, data_dir), HOLDOUT_START)


def impute_missing_freight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate freight for items where it is missing, and for holdout items as validation."""
    return freight.estimate_freight(
        OrderFlow.read(spark, data_dir), utc_midnight(HOLDOUT_START)
    )


def forecast_seller_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual weekly orders per seller over a four-week horizon."""
    return forecast.forecast_weekly_orders(
        OrderFlow.read(spark, data_dir).totals, FORECAST_START
    )
