-- uses: conformed_shipments, known_weather_bounds
SELECT
    c.* EXCLUDE (cell_lat, cell_lon, reject_reason),
    NOT (
        reject_reason IS NULL
        AND total_order_value > 0
        AND delivery_location_latitude BETWEEN -34 AND 6
        AND delivery_location_longitude BETWEEN -74 AND -34
        AND market_sentiment_on_purchase_date BETWEEN 1000 AND 5000
        AND (delivery_date_precipitation_sum BETWEEN 0 AND max_precipitation) IS NOT FALSE
        AND (delivery_date_mean_temp BETWEEN min_temp AND max_temp) IS NOT FALSE
    ) AS quarantined
FROM conformed_shipments c
LEFT JOIN known_weather_bounds b ON b.cell_lat = c.cell_lat AND b.cell_lon = c.cell_lon
