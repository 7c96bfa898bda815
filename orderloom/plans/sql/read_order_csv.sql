-- uses: csv_values
SELECT
    row_no,
    file_name,
    cells['order_id'] AS order_id,
    cells['customer_id'] AS customer_id,
    cells['order_status'] AS order_status,
    cells['order_purchase_timestamp']::TIMESTAMP AS order_purchase_timestamp,
    cells['order_delivered_customer_date']::TIMESTAMP AS order_delivered_customer_date,
    CASE
        WHEN NOT fits THEN 'layout'
        WHEN unreadable && ['order_purchase_timestamp', 'order_delivered_customer_date']
            THEN 'value'
    END AS problem
FROM csv_values
WHERE list_contains(header, 'order_status') AND NOT list_contains(header, 'order_item_id')
