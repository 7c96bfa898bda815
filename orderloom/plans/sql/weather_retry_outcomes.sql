-- uses: counted_attempts
SELECT
    request_id,
    count(attempt)::INT AS attempts,
    last(http_status ORDER BY attempt) AS last_status,
    coalesce(min(verdict) FILTER (http_status < 400), 'failed') AS outcome,
    coalesce(min(len(dates)) FILTER (http_status < 400 AND verdict = 'ok'), 0)::INT AS day_count
FROM (SELECT DISTINCT request_id FROM weather_replies)
LEFT JOIN counted_attempts USING (request_id)
GROUP BY request_id
