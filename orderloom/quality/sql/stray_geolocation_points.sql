-- uses: clean_geolocation
WITH points AS (
    SELECT
        row_no,
        geolocation_zip_code_prefix AS zip,
        geolocation_lat AS latitude,
        geolocation_lng AS longitude,
        median(geolocation_lat) OVER same_zip AS middle_lat,
        median(geolocation_lng) OVER same_zip AS middle_lon
    FROM clean_geolocation
    WINDOW same_zip AS (PARTITION BY geolocation_zip_code_prefix)
)
SELECT
    row_no,
    zip,
    latitude,
    longitude,
    2 * 6371 * asin(sqrt(least(
        1,
        sin(radians(latitude - middle_lat) / 2) ** 2
        + cos(radians(latitude)) * cos(radians(middle_lat))
            * sin(radians(longitude - middle_lon) / 2) ** 2
    ))) AS distance_km
FROM points
WHERE distance_km > 50
