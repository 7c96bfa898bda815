-- uses: good_csv_lines
WITH
    raw_orders AS (
        SELECT
            row_no,
            cells['order_id'] AS order_id,
            cells['customer_id'] AS customer_id,
            cells['order_status'] AS order_status,
            cells['order_purchase_timestamp']::TIMESTAMP AS order_purchase_timestamp,
            cells['order_delivered_customer_date']::TIMESTAMP AS order_delivered_customer_date,
            NULL AS order_estimated_delivery_date
        FROM good_csv_lines
        WHERE file_role = 'orders'
    ),
    raw_order_items AS (
        SELECT
            row_no,
            cells['order_id'] AS order_id,
            cells['order_item_id']::BIGINT AS order_item_id,
            cells['product_id'] AS product_id,
            cells['seller_id'] AS seller_id,
            cells['price']::DECIMAL(12, 2) AS price,
            cells['freight_value']::DECIMAL(12, 2) AS freight_value,
            NULL AS landed_at
        FROM good_csv_lines
        WHERE file_role = 'order_items'
    ),
    raw_customers AS (
        SELECT
            cells['customer_id'] AS customer_id,
            cells['customer_zip_code_prefix'] AS customer_zip_code_prefix
        FROM good_csv_lines
        WHERE file_role = 'customers'
    ),
    raw_geolocation AS (
        SELECT
            row_no,
            cells['geolocation_zip_code_prefix'] AS geolocation_zip_code_prefix,
            cells['geolocation_lat']::DOUBLE AS geolocation_lat,
            cells['geolocation_lng']::DOUBLE AS geolocation_lng,
            cells['geolocation_city'] AS geolocation_city,
            cells['geolocation_state'] AS geolocation_state
        FROM good_csv_lines
        WHERE file_role = 'geolocation'
    )
SELECT * FROM ({{enriched_orders}})
