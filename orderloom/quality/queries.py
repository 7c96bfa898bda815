"""The data-quality checks as queries over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.frames import union_all
from orderloom.plans.flow import OrderFlow
from orderloom.quality import losses, volumes
from orderloom.quality.stray_points import find_outlier_points
from orderloom.schemas import (
    CUSTOMER_ZIP,
    POINT_ZIP,
    RAW_INPUTS,
    SELLER_TOTALS,
    SELLER_ZIP,
    source_columns,
)
from orderloom.session import map_concurrently
from orderloom.sources.scratch import stage
from orderloom.sources.tables import Tables

_INPUT_KEYS = {
    "raw_orders": ["order_id"],
    "raw_order_items": ["order_id", "order_item_id"],
    "raw_sellers": ["seller_id"],
    "raw_customers": ["customer_id"],
}


def _select_source_columns(tables: Tables, name: str) -> DataFrame:
    return tables[name].select(*source_columns(RAW_INPUTS[name]))


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts across stages, flagging silent row loss and join fan-out."""
    flow = OrderFlow.read(spark, data_dir)
    reused_dfs = [flow.totals.select(*SELLER_TOTALS), flow.centroids]
    flow.totals, flow.centroids = map_concurrently(spark, stage, reused_dfs)
    return volumes.reconcile_stages(
        flow.orders, flow.totals, flow.located, flow.enriched
    )


def check_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's order count with the median of the previous four weeks."""
    return volumes.daily_volume(OrderFlow.read(spark, data_dir).orders)


def explain_dropped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order missing from the enriched rows, with the step that dropped it."""
    return losses.find_dropped_orders(OrderFlow.read(spark, data_dir))


def missing_freight_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per seller, the item prices omitted from the totals due to missing freight."""
    flow = OrderFlow.read(spark, data_dir)
    return losses.summarize_missing_freight(flow.orders, flow.items)


def stray_geolocation_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geolocation points more than 50 km from their zip's median position."""
    return find_outlier_points(OrderFlow.read(spark, data_dir).points)
