"""Input and output table schemas, as mappings from column name to SQL type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

ROW_NO = "row_no"
LANDED_AT = "landed_at"
PURCHASED_AT = "order_purchase_timestamp"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY = "order_estimated_delivery_date"
ORDER_VALUE = "total_order_value"
MARKET_CLOSE = "market_sentiment_on_purchase_date"
LATITUDE = "delivery_location_latitude"
LONGITUDE = "delivery_location_longitude"
TEMPERATURE = "delivery_date_mean_temp"
PRECIPITATION = "delivery_date_precipitation_sum"
POINT_ZIP = "geolocation_zip_code_prefix"
CUSTOMER_ZIP = "customer_zip_code_prefix"
SELLER_ZIP = "seller_zip_code_prefix"

MONEY = "decimal(18,2)"

ORDERS: Schema = {
    ROW_NO: "bigint",
    "order_id": "string",
    "customer_id": "string",
    "order_status": "string",
    PURCHASED_AT: "timestamp_ntz",
    DELIVERED_AT: "timestamp_ntz",
    ESTIMATED_DELIVERY: "date",
    LANDED_AT: "timestamp",
}
ORDER_ITEMS: Schema = {
    ROW_NO: "bigint",
    "order_id": "string",
    "order_item_id": "bigint",
    "product_id": "string",
    "seller_id": "string",
    "price": "decimal(12,2)",
    "freight_value": "decimal(12,2)",
    LANDED_AT: "timestamp",
}
SELLERS: Schema = {
    ROW_NO: "bigint",
    "seller_id": "string",
    SELLER_ZIP: "string",
    "seller_city": "string",
}
CUSTOMERS: Schema = {"customer_id": "string", CUSTOMER_ZIP: "string"}
GEOLOCATION: Schema = {
    ROW_NO: "bigint",
    POINT_ZIP: "string",
    "geolocation_lat": "double",
    "geolocation_lng": "double",
    "geolocation_city": "string",
    "geolocation_state": "string",
}
CSV_LINES: Schema = {ROW_NO: "bigint", "file_name": "string", "line_text": "string"}
WEATHER_REPLIES: Schema = {
    "request_id": "bigint",
    "attempt": "int",
    "latitude": "double",
    "longitude": "double",
    "start_date": "date",
    "end_date": "date",
    "logged_at": "timestamp",
    "http_status": "int",
    "reply_body": "string",
}
MARKET_CLOSES: Schema = {"trade_date": "date", "close_price": "double"}
WEATHER_DAYS: Schema = {
    "cell_lat": "int",
    "cell_lon": "int",
    "weather_date": "date",
    "mean_temp": "double",
    "precipitation": "double",
}
WEATHER_BOUNDS: Schema = {
    "cell_lat": "int",
    "cell_lon": "int",
    "min_temp": "double",
    "max_temp": "double",
    "max_precipitation": "double",
}

RAW_INPUTS: Mapping[str, Schema] = {
    "raw_orders": ORDERS,
    "raw_order_items": ORDER_ITEMS,
    "raw_sellers": SELLERS,
    "raw_customers": CUSTOMERS,
    "raw_geolocation": GEOLOCATION,
}
TABLES: Mapping[str, Schema] = {
    **RAW_INPUTS,
    "csv_lines": CSV_LINES,
    "weather_replies": WEATHER_REPLIES,
    "market_closes": MARKET_CLOSES,
    "weather_days": WEATHER_DAYS,
    "weather_bounds": WEATHER_BOUNDS,
}

SELLER_TOTALS: Schema = {
    "order_id": "string",
    "seller_id": "string",
    "customer_id": "string",
    PURCHASED_AT: "timestamp_ntz",
    DELIVERED_AT: "timestamp_ntz",
    ORDER_VALUE: MONEY,
}
LOCATED: Schema = {
    "order_id": "string",
    "seller_id": "string",
    PURCHASED_AT: "timestamp_ntz",
    DELIVERED_AT: "timestamp_ntz",
    ORDER_VALUE: MONEY,
    LATITUDE: "double",
    LONGITUDE: "double",
}
ENRICHED: Schema = {
    "order_id": "string",
    "seller_id": "string",
    PURCHASED_AT: "timestamp",
    DELIVERED_AT: "timestamp",
    ORDER_VALUE: MONEY,
    MARKET_CLOSE: "double",
    LATITUDE: "double",
    LONGITUDE: "double",
    TEMPERATURE: "double",
    PRECIPITATION: "double",
}
SERVING_NUMERIC_TYPES: Schema = {
    ORDER_VALUE: "decimal(12,2)",
    MARKET_CLOSE: "decimal(10,2)",
    LATITUDE: "decimal(9,6)",
    LONGITUDE: "decimal(9,6)",
    TEMPERATURE: "decimal(5,2)",
    PRECIPITATION: "decimal(5,2)",
}
SERVING: Schema = {**ENRICHED, **SERVING_NUMERIC_TYPES}

# Composite key: a multi-seller order has one row per seller, so order_id alone is not unique.
SERVING_KEY = ("order_id", "seller_id")
MAX_ID_LENGTH = 50


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())


def source_columns(schema: Schema) -> Schema:
    """Return the columns exported by the source system, excluding ingestion metadata."""
    return {
        name: sql_type
        for name, sql_type in schema.items()
        if name not in (ROW_NO, LANDED_AT)
    }
