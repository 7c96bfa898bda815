-- uses: clean_orders
SELECT order_id, customer_id, order_purchase_timestamp, order_delivered_customer_date, row_no
FROM clean_orders
