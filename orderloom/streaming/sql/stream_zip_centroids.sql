-- uses: zip_centroids, clean_geolocation
SELECT *
FROM zip_centroids
JOIN (
    SELECT geolocation_zip_code_prefix, count(*) AS point_count FROM clean_geolocation GROUP BY ALL
) USING (geolocation_zip_code_prefix)
