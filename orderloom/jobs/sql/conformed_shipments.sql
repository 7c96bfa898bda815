-- uses: enriched_shipments
-- Going through text rounds a number as it is written, not as it is stored.
WITH converted AS (
    SELECT
        order_id,
        seller_id,
        order_purchase_timestamp,
        order_delivered_customer_date,
        try_cast(total_order_value AS DECIMAL(12, 2)) AS total_order_value,
        try_cast(COLUMNS('^market_')::VARCHAR AS DECIMAL(10, 2)),
        try_cast(COLUMNS('^delivery_location_')::VARCHAR AS DECIMAL(9, 6)),
        try_cast(COLUMNS('^delivery_date_')::VARCHAR AS DECIMAL(5, 2)),
        min(cell_lat) AS cell_lat,
        min(cell_lon) AS cell_lon
    FROM enriched_shipments
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN length(order_id) > 50 OR length(seller_id) > 50 THEN 'id_too_long'
        WHEN total_order_value + market_sentiment_on_purchase_date + delivery_date_mean_temp
            + delivery_date_precipitation_sum IS NULL THEN 'overflow'
        WHEN count(*) OVER (PARTITION BY order_id, seller_id) > 1 THEN 'key_conflict'
    END AS reject_reason
FROM converted
