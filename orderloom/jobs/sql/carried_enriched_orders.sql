-- uses: timed_shipments, complete_weather
WITH days AS (
    SELECT purchase_utc::DATE AS purchase_date, min(order_id) AS first_order_id
    FROM timed_shipments
    GROUP BY purchase_date
),
sourced AS (
    SELECT
        purchase_date,
        last_value(trade_date IGNORE NULLS) OVER (ORDER BY first_order_id) AS source
    FROM days
    LEFT JOIN market_closes ON trade_date = purchase_date
)
SELECT
    order_id,
    seller_id,
    purchase_utc AS order_purchase_timestamp,
    delivered_utc AS order_delivered_customer_date,
    total_order_value,
    close_price AS market_sentiment_on_purchase_date,
    delivery_location_latitude,
    delivery_location_longitude,
    mean_temp AS delivery_date_mean_temp,
    precipitation AS delivery_date_precipitation_sum
FROM timed_shipments s
JOIN sourced ON purchase_date = purchase_utc::DATE
JOIN market_closes ON trade_date = source AND NOT isnan(close_price)
JOIN complete_weather w
    ON w.cell_lat = s.cell_lat AND w.cell_lon = s.cell_lon AND weather_date = delivered_utc::DATE
