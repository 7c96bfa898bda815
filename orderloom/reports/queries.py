"""Query entry points that build each report from a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.frames import union_all
from orderloom.operators.sketches import find_frequent_values
from orderloom.plans.flow import OrderFlow
from orderloom.reports import estimates, geography, sellers, weather
from orderloom.schemas import POINT_ZIP
from orderloom.sources.tables import Tables


def seller_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's monthly orders, customers, revenue, delivery time and late orders."""
    flow = OrderFlow.read(spark, data_dir)
    return sellers.build_monthly_scorecard(flow.totals, flow.sellers)


def top_sellers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sellers by revenue in each delivery state."""
    return sellers.get_top_sellers_by_state(OrderFlow.read(spark, data_dir).located)


def seller_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's daily, 7-day, 30-day and lifetime revenue."""
    return sellers.compute_rolling_revenue(OrderFlow.read(spark, data_dir).totals)


def seller_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sellers by revenue and assign ABC tiers by cumulative revenue share."""
    return sellers.compute_revenue_concentration(OrderFlow.read(spark, data_dir).totals)


def market_revenue_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between each seller's daily revenue and the market close."""
    return sellers.compute_market_correlation(OrderFlow.read(spark, data_dir).enriched)


def revenue_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, order counts and seller counts from zip to city, state and country."""
    return geography.compute_revenue_rollup(OrderFlow.read(spark, data_dir).located)


def shipping_lane_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distance, revenue and delivery time per seller state and delivery state pair."""
    flow = OrderFlow.read(spark, data_dir)
    return geography.compute_lane_statistics(flow.located, flow.sellers, flow.centroids)


def orders_in_transit_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day count and value of in-transit shipments per delivery state."""
    return geography.compute_daily_in_transit(OrderFlow.read(spark, data_dir).located)


def delivery_time_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery times by rainfall and temperature on the delivery date."""
    return weather.summarize_delivery_time_by_band(
        OrderFlow.read(spark, data_dir).enriched
    )


def transit_rain_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rainfall at each order's destination over its transit period."""
    flow = OrderFlow.read(spark, data_dir)
    return weather.compute_rain_in_transit(
        flow.without_repeats().located, flow.tables["weather_days"]
    )


def approx_seller_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and product counts per seller."""
    flow = OrderFlow.read(spark, data_dir)
    return estimates.estimate_seller_reach(flow.orders, flow.items)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and overall quantiles of the seller totals."""
    return estimates.estimate_value_quantiles(OrderFlow.read(spark, data_dir).totals)


def approx_weather_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many locations and days the weather cache must hold, by month."""
    flow = OrderFlow.read(spark, data_dir)
    return estimates.estimate_weather_demand(flow.orders, flow.customers)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find seller, product, customer and zip keys that account for at least 0.5% of raw rows."""
    tables = Tables(spark, data_dir)
    key_cols = {
        "raw_order_items": ["seller_id", "product_id"],
        "raw_orders": ["customer_id"],
        "raw_geolocation": [POINT_ZIP],
    }
    return union_all(
        find_frequent_values(tables[name], keys, 0.005)
        for name, keys in key_cols.items()
    )
