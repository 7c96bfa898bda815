-- uses: enriched_orders
WITH limits (column_name, low, high) AS (
    VALUES
        ('total_order_value', 0.005, 'inf'::DOUBLE),
        ('market_sentiment_on_purchase_date', 1000, 5000),
        ('delivery_location_latitude', -34, 6),
        ('delivery_location_longitude', -74, -34),
        ('delivery_date_mean_temp', -20, 50),
        ('delivery_date_precipitation_sum', 0, 500)
),
cells AS (
    UNPIVOT (SELECT COLUMNS('^(total|market|delivery)_')::DOUBLE FROM enriched_orders) ON COLUMNS(*)
)
SELECT
    column_name,
    count(value) AS row_count,
    count(*) FILTER (value NOT BETWEEN low AND high) AS violations,
    min(value) AS lowest,
    max(value) AS highest,
    violations = 0 AS passed
FROM limits
LEFT JOIN cells ON name = column_name
GROUP BY column_name
