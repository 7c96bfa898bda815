-- uses: clean_geolocation
WITH RECURSIVE names AS (
    SELECT geolocation_state AS state, geolocation_city AS city, count(*) AS point_count
    FROM clean_geolocation
    WHERE state IS NOT NULL AND city NOT IN ('', 'nan')
    GROUP BY ALL
),
shortened AS (
    SELECT state, city, place, city[:place - 1] || city[place + 1:] AS rest
    FROM (SELECT *, unnest(generate_series(1, length(city))) AS place FROM names)
),
links AS (
    SELECT state, a.city, b.city AS partner
    FROM shortened a
    JOIN shortened b USING (state, place, rest)
    UNION
    SELECT state, unnest([city, rest]), unnest([rest, city])
    FROM shortened
    SEMI JOIN (SELECT state, city AS rest FROM names) USING (state, rest)
),
reached (state, city, other) AS (
    SELECT state, city, city FROM names
    UNION
    SELECT r.state, r.city, partner
    FROM reached r
    JOIN links l ON l.state = r.state AND l.city = other
)
SELECT
    n.state AS geolocation_state,
    n.city AS geolocation_city,
    n.point_count,
    first(o.city ORDER BY o.point_count DESC, o.city) AS standard_city,
    count(*) AS group_size
FROM names n
JOIN reached r ON r.state = n.state AND r.city = n.city
JOIN names o ON o.state = n.state AND o.city = other
GROUP BY ALL
