-- uses: fold_city_names
SELECT
    row_no, geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
    folded_city AS geolocation_city, geolocation_state
FROM raw_geolocation g
JOIN fold_city_names ON g.geolocation_city IS NOT DISTINCT FROM raw_city
WHERE geolocation_zip_code_prefix IS NOT NULL
    AND abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180
    AND NOT isnan(geolocation_lat + geolocation_lng)
