-- uses: counted_attempts, weather_retry_outcomes, unnest_weather_replies
WITH
    tries AS (
        SELECT
            *,
            logged_at::DATE AS logged_date,
            count(*) OVER (PARTITION BY logged_at::DATE) AS day_attempts,
            CASE
                WHEN http_status IS NULL THEN 'timeout'
                WHEN http_status >= 400 THEN http_status::VARCHAR
                WHEN outcome IN ('malformed', 'no_daily') THEN outcome
            END AS cause
        FROM counted_attempts
        JOIN weather_retry_outcomes USING (request_id)
    ),
    asked AS (
        SELECT
            logged_date,
            cause,
            latitude,
            longitude,
            start_date + unnest(range(end_date - start_date + 1))::INT AS weather_date
        FROM tries
        WHERE outcome != 'ok'
    ),
    unfilled AS (
        SELECT logged_date, cause, count(*) AS days
        FROM (SELECT DISTINCT * FROM asked)
        ANTI JOIN unnest_weather_replies USING (latitude, longitude, weather_date)
        GROUP BY ALL
    )
SELECT
    logged_date,
    cause,
    count(*) AS failed_attempts,
    min(day_attempts) AS day_attempts,
    count(DISTINCT request_id) FILTER (outcome = 'ok') AS recovered_requests,
    count(DISTINCT request_id) FILTER (outcome != 'ok') AS lost_requests,
    coalesce(min(unfilled.days), 0) AS unfilled_days
FROM tries
LEFT JOIN unfilled USING (logged_date, cause)
WHERE cause IS NOT NULL
GROUP BY logged_date, cause
