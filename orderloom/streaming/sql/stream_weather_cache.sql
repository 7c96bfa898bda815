-- uses: parsed_replies
SELECT
    latitude,
    longitude,
    dates[place]::DATE AS weather_date,
    temperatures[place]::DOUBLE AS mean_temp,
    precipitations[place]::DOUBLE AS precipitation,
    request_id
FROM (
    SELECT *, generate_subscripts(dates, 1) AS place
    FROM parsed_replies
    WHERE http_status < 400 AND verdict = 'ok'
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY latitude, longitude, dates[place]
    ORDER BY logged_at DESC, request_id DESC, attempt DESC, place DESC
)
