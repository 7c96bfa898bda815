-- uses: csv_headers, csv_values, good_csv_lines
WITH kept AS (
    SELECT
        file_name,
        count(*) AS good_lines,
        count(DISTINCT CASE
            WHEN file_role = 'sellers' THEN cells['seller_id']
            WHEN file_role = 'order_items'
                AND list_has_all(map_keys(cells), ['product_id', 'seller_id', 'price'])
                THEN cells['order_item_id']::BIGINT || ' ' || cells['order_id']
            WHEN file_role = 'orders' AND cells['order_status'] = 'delivered'
                AND cells['order_purchase_timestamp'] IS NOT NULL
                AND cells['order_delivered_customer_date'] IS NOT NULL
                THEN cells['order_id']
            WHEN file_role = 'geolocation' AND cells['geolocation_zip_code_prefix'] IS NOT NULL
                AND abs(cells['geolocation_lat']::DOUBLE) <= 90
                AND abs(cells['geolocation_lng']::DOUBLE) <= 180
                THEN row_no::VARCHAR
            WHEN file_role = 'customers'
                AND list_has_all(map_keys(cells), ['customer_id', 'customer_zip_code_prefix'])
                THEN row_no::VARCHAR
            WHEN file_role = 'other' THEN row_no::VARCHAR
        END) AS rows_out
    FROM good_csv_lines
    GROUP BY file_name
)
SELECT
    file_name,
    file_role,
    coalesce(data_lines, 0) AS rows_in,
    coalesce(data_lines, 0) - coalesce(good_lines, 0) AS bad_lines,
    coalesce(kept.rows_out, 0) AS rows_out
FROM csv_headers
LEFT JOIN (SELECT file_name, count(*) AS data_lines FROM csv_values GROUP BY ALL) USING (file_name)
LEFT JOIN kept USING (file_name)
