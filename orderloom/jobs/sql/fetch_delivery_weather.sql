-- uses: wanted_weather
SELECT
    zip,
    weather_date,
    CASE WHEN covered IS NULL THEN 'failed' WHEN known IS NULL THEN 'no_day' ELSE 'ok' END
        AS status,
    if(covered, 1, 3) AS attempts,
    if(isnan(mean_temp), NULL, mean_temp) AS mean_temp,
    if(isnan(precipitation), NULL, precipitation) AS precipitation
FROM wanted_weather
LEFT JOIN (SELECT DISTINCT cell_lat, cell_lon, true AS covered FROM weather_days)
    USING (cell_lat, cell_lon)
LEFT JOIN (SELECT *, true AS known FROM weather_days) USING (cell_lat, cell_lon, weather_date)
