-- uses: shipments
SELECT
    order_id,
    zip,
    greatest(last_day - first_day + 1, 0)::INT AS transit_days,
    count(precipitation)::INT AS observed_days,
    count(*) FILTER (precipitation >= 1)::INT AS rainy_days,
    sum(precipitation) AS total_rain,
    max(precipitation) AS max_rain
FROM (
    SELECT DISTINCT
        order_id, zip, cell_lat, cell_lon,
        order_purchase_timestamp::DATE AS first_day,
        order_delivered_customer_date::DATE AS last_day
    FROM shipments
) t
LEFT JOIN (FROM weather_days WHERE precipitation BETWEEN 0 AND 500 AND NOT isnan(precipitation)) w
    ON w.cell_lat = t.cell_lat AND w.cell_lon = t.cell_lon
    AND weather_date BETWEEN first_day AND last_day
GROUP BY ALL
