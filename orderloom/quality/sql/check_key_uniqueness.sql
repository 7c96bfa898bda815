WITH keyed AS (
    SELECT
        'raw_orders' AS table_name, order_id AS key_text, NULL::BIGINT AS key_item,
        json_array(
            customer_id, order_status, order_purchase_timestamp,
            order_delivered_customer_date, order_estimated_delivery_date
        ) AS content
    FROM raw_orders
    UNION ALL
    SELECT
        'raw_order_items', order_id, order_item_id,
        json_array(product_id, seller_id, price, freight_value)
    FROM raw_order_items
    WHERE order_item_id IS NOT NULL
    UNION ALL
    SELECT 'raw_sellers', seller_id, NULL, json_array(seller_zip_code_prefix, seller_city)
    FROM raw_sellers
    UNION ALL
    SELECT 'raw_customers', customer_id, NULL, json_array(customer_zip_code_prefix)
    FROM raw_customers
)
SELECT table_name, key_text, key_item, count(*) AS row_count, count(DISTINCT content) AS versions
FROM keyed
WHERE key_text IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
