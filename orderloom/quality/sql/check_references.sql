-- uses: clean_geolocation
SELECT link_name, missing_key, count(*) AS child_rows
FROM (
    SELECT 'item_order' AS link_name, order_id AS missing_key
    FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
    UNION ALL
    SELECT 'item_seller', seller_id FROM raw_order_items ANTI JOIN raw_sellers USING (seller_id)
    UNION ALL
    SELECT 'order_customer', customer_id FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
    UNION ALL
    SELECT 'customer_zip', customer_zip_code_prefix
    FROM raw_customers
    ANTI JOIN clean_geolocation ON customer_zip_code_prefix = geolocation_zip_code_prefix
    UNION ALL
    SELECT 'seller_zip', seller_zip_code_prefix
    FROM raw_sellers
    ANTI JOIN clean_geolocation ON seller_zip_code_prefix = geolocation_zip_code_prefix
)
WHERE missing_key IS NOT NULL
GROUP BY ALL
