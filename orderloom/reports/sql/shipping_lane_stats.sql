-- uses: shipments, clean_sellers, zip_centroids
SELECT
    geolocation_state AS seller_state,
    delivery_state,
    count(*) AS shipments,
    sum(total_order_value)::DECIMAL(18, 2) AS revenue,
    avg(2 * 6371 * asin(sqrt(least(
        1,
        sin(radians(delivery_location_latitude - geolocation_lat) / 2) ** 2
        + cos(radians(delivery_location_latitude)) * cos(radians(geolocation_lat))
            * sin(radians(delivery_location_longitude - geolocation_lng) / 2) ** 2
    )))) AS mean_km,
    median(epoch(order_delivered_customer_date - order_purchase_timestamp)) / 86400
        AS median_delivery_days
FROM shipments
JOIN clean_sellers USING (seller_id)
JOIN zip_centroids ON geolocation_zip_code_prefix = seller_zip_code_prefix
GROUP BY ALL
