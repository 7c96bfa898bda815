-- uses: csv_records
SELECT
    file_name,
    fields AS header,
    CASE
        WHEN list_contains(fields, 'seller_zip_code_prefix') THEN 'sellers'
        WHEN list_has_all(fields, ['order_id', 'order_item_id']) THEN 'order_items'
        WHEN list_contains(fields, 'order_status') THEN 'orders'
        WHEN list_contains(fields, 'geolocation_zip_code_prefix') THEN 'geolocation'
        WHEN list_contains(fields, 'customer_zip_code_prefix') THEN 'customers'
        ELSE 'other'
    END AS file_role
FROM csv_records
WHERE is_header
