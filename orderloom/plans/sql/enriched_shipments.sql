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
    precipitation AS delivery_date_precipitation_sum,
    delivery_state,
    s.cell_lat,
    s.cell_lon
FROM timed_shipments s
ASOF JOIN known_closes ON purchase_utc::DATE >= trade_date
JOIN complete_weather w
    ON w.cell_lat = s.cell_lat AND w.cell_lon = s.cell_lon AND weather_date = delivered_utc::DATE
WHERE purchase_utc::DATE - trade_date <= 90
