-- uses: clean_customers, zip_centroids
WITH unplaced AS (
    SELECT customer_zip_code_prefix AS zip, count(*) AS customer_rows
    FROM clean_customers
    WHERE customer_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM zip_centroids)
    GROUP BY zip
),
donors AS (
    SELECT zip, digits, geolocation_lat, geolocation_lng
    FROM (SELECT zip, unnest([1, 2, 3, 4, 5]) AS digits FROM unplaced)
    JOIN zip_centroids ON starts_with(geolocation_zip_code_prefix, left(lpad(zip, 5, '0'), digits))
    WHERE regexp_full_match(zip, '[0-9]{1,5}')
        AND regexp_full_match(geolocation_zip_code_prefix, '[0-9]{5}')
    QUALIFY digits = max(digits) OVER (PARTITION BY zip)
)
SELECT
    zip,
    customer_rows,
    coalesce(max(digits), 0) AS shared_digits,
    count(digits) AS donor_zips,
    avg(geolocation_lat) AS latitude,
    avg(geolocation_lng) AS longitude
FROM unplaced
LEFT JOIN donors USING (zip)
GROUP BY zip, customer_rows
