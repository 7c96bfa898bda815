-- uses: timed_shipments
SELECT
    zip,
    min(delivery_location_latitude) AS latitude,
    min(delivery_location_longitude) AS longitude,
    min(delivered_utc::DATE) AS start_date,
    max(delivered_utc::DATE) AS end_date,
    list_sort(list(DISTINCT delivered_utc::DATE)) AS wanted_dates,
    count(*) AS lookups
FROM timed_shipments
GROUP BY zip
