-- uses: counted_attempts
SELECT
    request_id,
    (place - 1)::INT AS day_index,
    latitude,
    longitude,
    dates[place]::DATE AS weather_date,
    temperatures[place]::DOUBLE AS mean_temp,
    precipitations[place]::DOUBLE AS precipitation
FROM (
    SELECT *, generate_subscripts(dates, 1) AS place
    FROM counted_attempts
    WHERE http_status < 400 AND verdict = 'ok'
)
