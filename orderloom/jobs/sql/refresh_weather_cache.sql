-- uses: wanted_weather_by_july, wanted_weather
WITH days AS (
    SELECT zip, weather_date, known, coalesce(known AND wanted_before, false) AS cached
    FROM wanted_weather
    LEFT JOIN (SELECT *, true AS known FROM weather_days) USING (cell_lat, cell_lon, weather_date)
    LEFT JOIN (SELECT zip, weather_date, true AS wanted_before FROM wanted_weather_by_july)
        USING (zip, weather_date)
)
SELECT
    zip,
    count(*) AS wanted_days,
    count(*) FILTER (cached) AS cached_days,
    count(*) FILTER (NOT cached) AS asked_days,
    count(*) FILTER (known AND NOT cached) AS added_days,
    min(weather_date) FILTER (NOT cached) AS start_date,
    max(weather_date) FILTER (NOT cached) AS end_date
FROM days
GROUP BY zip
