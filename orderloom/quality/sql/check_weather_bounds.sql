-- uses: enriched_shipments, known_weather_bounds
WITH judged AS (
    SELECT
        cell_lat,
        cell_lon,
        min_temp IS NOT NULL AS has_bounds,
        delivery_date_mean_temp < min_temp AS cold,
        delivery_date_mean_temp > max_temp AS hot,
        delivery_date_precipitation_sum NOT BETWEEN 0 AND max_precipitation AS wet
    FROM enriched_shipments
    LEFT JOIN known_weather_bounds USING (cell_lat, cell_lon)
)
SELECT
    cell_lat,
    cell_lon,
    has_bounds,
    count(*) AS row_count,
    count(*) FILTER (cold) AS too_cold,
    count(*) FILTER (hot) AS too_hot,
    count(*) FILTER (wet) AS bad_rain,
    count(*) FILTER (cold OR hot OR wet) AS violating_rows
FROM judged
GROUP BY ALL
