-- uses: seller_order_totals, clean_customers, zip_centroids
SELECT
    t.*,
    customer_zip_code_prefix AS zip,
    geolocation_lat AS delivery_location_latitude,
    geolocation_lng AS delivery_location_longitude,
    floor(geolocation_lat)::INT AS cell_lat,
    floor(geolocation_lng)::INT AS cell_lon,
    geolocation_city AS delivery_city,
    geolocation_state AS delivery_state
FROM seller_order_totals t
JOIN clean_customers USING (customer_id)
JOIN zip_centroids ON geolocation_zip_code_prefix = customer_zip_code_prefix
