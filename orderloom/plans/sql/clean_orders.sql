SELECT
    order_id, customer_id, order_status, order_purchase_timestamp,
    order_delivered_customer_date, order_estimated_delivery_date, row_no
FROM raw_orders
WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    AND order_delivered_customer_date IS NOT NULL AND order_status = 'delivered'
QUALIFY row_no = min(row_no) OVER (PARTITION BY order_id)
