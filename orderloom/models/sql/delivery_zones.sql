-- uses: clean_geolocation
WITH RECURSIVE zones (iteration, zone_no, point_count, centre_lat, centre_lng) AS (
    SELECT
        0,
        row_number() OVER (ORDER BY count(*) DESC, geolocation_zip_code_prefix)::INT AS zone_no,
        0::BIGINT,
        avg(geolocation_lat),
        avg(geolocation_lng)
    FROM clean_geolocation
    GROUP BY geolocation_zip_code_prefix
    QUALIFY zone_no <= 24
    UNION ALL
    SELECT
        iteration + 1,
        zone_no,
        count(*) FILTER (is_nearest),
        coalesce(avg(geolocation_lat) FILTER (is_nearest), centre_lat),
        coalesce(avg(geolocation_lng) FILTER (is_nearest), centre_lng)
    FROM (
        SELECT
            zones.*,
            geolocation_lat,
            geolocation_lng,
            1 = row_number() OVER (
                PARTITION BY row_no
                ORDER BY (geolocation_lat - centre_lat) ** 2 + (geolocation_lng - centre_lng) ** 2,
                    zone_no
            ) AS is_nearest
        FROM zones, clean_geolocation
        WHERE iteration < 10
    )
    GROUP BY iteration, zone_no, centre_lat, centre_lng
)
SELECT * EXCLUDE (iteration) FROM zones WHERE iteration = 10
