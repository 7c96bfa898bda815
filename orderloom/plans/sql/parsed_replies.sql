WITH bodies AS (
    SELECT DISTINCT *, if(json_valid(reply_body), reply_body, NULL) AS body FROM weather_replies
),
arrays AS (
    SELECT
        *,
        json_extract_string(body, '$.daily.time[*]') AS dates,
        json_extract(body, '$.daily.temperature_2m_mean[*]') AS temperatures,
        json_extract(body, '$.daily.precipitation_sum[*]') AS precipitations
    FROM bodies
)
SELECT
    *,
    CASE
        WHEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.daily'), 'NULL') = 'NULL'
            THEN 'no_daily'
        WHEN json_type(body, '$.daily.time') = 'ARRAY'
            AND json_type(body, '$.daily.temperature_2m_mean') = 'ARRAY'
            AND json_type(body, '$.daily.precipitation_sum') = 'ARRAY'
            AND len(dates) <= least(len(temperatures), len(precipitations))
            AND len([d FOR d IN dates IF try_cast(d AS DATE)::VARCHAR = d]) = len(dates)
            AND len([
                v FOR v IN temperatures || precipitations
                IF json_type(v) NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
            ]) = 0
            THEN 'ok'
        ELSE 'malformed'
    END AS verdict
FROM arrays
