-- uses: seller_order_totals, order_times_utc, market_close_asof
-- uses: impute_missing_locations, complete_weather
WITH places (zip, latitude, longitude, location_estimated) AS (
    SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, false FROM zip_centroids
    UNION ALL
    SELECT zip, latitude, longitude, true FROM impute_missing_locations
),
deliveries AS (
    SELECT *, row_number() OVER () AS delivery_no
    FROM seller_order_totals
    JOIN order_times_utc USING (order_id)
    JOIN market_close_asof USING (order_id)
    JOIN clean_customers USING (customer_id)
    JOIN places ON zip = customer_zip_code_prefix
    WHERE close_price IS NOT NULL
),
offers AS (
    SELECT *, cell_lat - floor(latitude) AS north, cell_lon - floor(longitude) AS east
    FROM deliveries
    JOIN complete_weather ON weather_date = delivered_utc::DATE
)
SELECT
    order_id,
    seller_id,
    purchase_utc AS order_purchase_timestamp,
    delivered_utc AS order_delivered_customer_date,
    total_order_value,
    close_price AS market_sentiment_on_purchase_date,
    latitude AS delivery_location_latitude,
    longitude AS delivery_location_longitude,
    mean_temp AS delivery_date_mean_temp,
    precipitation AS delivery_date_precipitation_sum,
    location_estimated,
    north <> 0 OR east <> 0 AS weather_borrowed
FROM offers
WHERE abs(north) <= 2 AND abs(east) <= 2
QUALIFY 1 = row_number() OVER (
    PARTITION BY delivery_no ORDER BY north ** 2 + east ** 2, north, east
)
