-- uses: timed_shipments, known_closes, complete_weather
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
ASOF JOIN known_closes ON s.order_purchase_timestamp::DATE >= trade_date
JOIN complete_weather w
    ON w.cell_lat = s.cell_lat AND w.cell_lon = s.cell_lon
    AND weather_date = s.order_delivered_customer_date::DATE
WHERE s.order_purchase_timestamp::DATE - trade_date <= 90
