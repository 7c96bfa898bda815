"""The stages of the order flow as queries over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.clock import LOCAL_ZONE
from orderloom.functions.text import normalize_name
from orderloom.plans import csv_drop, imputation, market, order_times, weather
from orderloom.plans.cleaning import clean
from orderloom.plans.flow import OrderFlow
from orderloom.plans.weather_replies import resolve_request_outcomes
from orderloom.schemas import (
    ENRICHED,
    LANDED_AT,
    LOCATED,
    ORDER_ITEMS,
    ORDERS,
    ROW_NO,
    SELLER_TOTALS,
    SELLERS,
    source_columns,
)
from orderloom.sources.tables import Tables


def fold_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw city name with its normalized form and row count."""
    tables = Tables(spark, data_dir)
    cities = tables["raw_geolocation"].selectExpr("geolocation_city AS raw_city")
    return (
        cities.union(tables["raw_sellers"].select("seller_city"))
        .groupBy("raw_city")
        .agg(
            normalize_name("raw_city").alias("folded_city"),
            F.count("*").alias("row_count"),
        )
    )


def clean_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row of each seller, with its city normalized."""
    return OrderFlow.read(spark, data_dir).sellers.select(
        *source_columns(SELLERS), ROW_NO
    )


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first complete row of each order line; freight may be missing."""
    items = clean(Tables(spark, data_dir)["raw_order_items"])
    return items.select(*source_columns(ORDER_ITEMS), ROW_NO, LANDED_AT)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first complete delivered row of each order."""
    return OrderFlow.read(spark, data_dir).orders.select(
        *source_columns(ORDERS), ROW_NO
    )


def clean_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points that have a zip and valid coordinates, with city names normalized."""
    return OrderFlow.read(spark, data_dir).points


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer rows that have both an id and a zip, including duplicates."""
    return OrderFlow.read(spark, data_dir).customers


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean position, first city and first non-null state of each zip."""
    return OrderFlow.read(spark, data_dir).centroids.drop("point_count")


def seller_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum price plus freight per delivered order and seller."""
    return OrderFlow.read(spark, data_dir).totals.select(*SELLER_TOTALS)


def located_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller totals geocoded to the centroid of the customer's zip."""
    return OrderFlow.read(spark, data_dir).located.select(*LOCATED)


def order_times_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's times in UTC, with nulls for those in a DST gap or overlap."""
    return order_times.validate_order_times(OrderFlow.read(spark, data_dir).orders)


def market_close_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's latest close as of its UTC purchase date, with a 90-day lookback."""
    flow = OrderFlow.read(spark, data_dir)
    orders_with_close = market.with_latest_close(
        order_times.convert_to_utc(flow.orders), flow.tables["market_closes"]
    )
    age_days = F.datediff("purchase_date", "trade_date").alias("age_days")
    return orders_with_close.select(
        "order_id", "purchase_date", "trade_date", "close_price", age_days
    )


def market_close_carried(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each purchase date's close in CSV export order, flagging future closes."""
    flow = OrderFlow.read(spark, data_dir)
    return market.forward_fill_closes(
        order_times.convert_to_utc(flow.orders), flow.tables["market_closes"]
    )


def enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return geocoded totals in UTC, with the close at purchase and the weather at delivery."""
    return OrderFlow.read(spark, data_dir).enriched.select(*ENRICHED)


def enriched_orders_local_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich orders by local date, so evening timestamps do not roll into the next UTC day."""
    return OrderFlow(Tables(spark, data_dir), day_zone=LOCAL_ZONE).enriched.select(
        *ENRICHED
    )


def enriched_orders_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched orders, including those recovered by imputing location or weather."""
    return imputation.enrich_with_estimates(OrderFlow.read(spark, data_dir))


def preview_enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three enriched rows by order and seller, without a full sort."""
    return enriched_orders(spark, data_dir).orderBy(*ENRICHED).limit(3)


def weather_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan one weather request per delivery zip, spanning all its required dates."""
    return weather.plan_requests(
        weather.get_required_weather_days(OrderFlow.read(spark, data_dir).deliveries)
    )


def weather_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged weather request's outcome under the three-attempt retry policy."""
    requests = resolve_request_outcomes(Tables(spark, data_dir)["weather_replies"])
    return requests.select(
        "request_id", "attempts", "last_status", "outcome", "day_count"
    )


def impute_missing_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute coordinates for each customer zip without a centroid from neighbouring zips."""
    flow = OrderFlow.read(spark, data_dir)
    return imputation.estimate_missing_centroids(flow.customers, flow.centroids)


def impute_missing_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute weather for delivery dates missing from the archive, using the nearest cell."""
    flow = OrderFlow.read(spark, data_dir)
    required_days = weather.get_required_weather_days(flow.without_repeats().deliveries)
    return imputation.impute_weather_from_neighbours(
        required_days, flow.tables["weather_days"]
    )


def read_order_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order files of a CSV drop into typed columns, flagging malformed lines."""
    return csv_drop.parse_order_lines(Tables(spark, data_dir)["csv_lines"])


def route_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming CSV file by header and count its rows before and after cleaning."""
    lines = Tables(spark, data_dir)["csv_lines"]
    return csv_drop.build_file_report(
        csv_drop.parse_lines(lines, csv_drop.extract_file_headers(lines))
    )
