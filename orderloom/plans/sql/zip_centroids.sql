-- uses: clean_geolocation
SELECT
    geolocation_zip_code_prefix,
    avg(geolocation_lat) AS geolocation_lat,
    avg(geolocation_lng) AS geolocation_lng,
    first(geolocation_city ORDER BY row_no) AS geolocation_city,
    first(geolocation_state ORDER BY geolocation_state IS NULL, row_no) AS geolocation_state
FROM clean_geolocation
GROUP BY geolocation_zip_code_prefix
