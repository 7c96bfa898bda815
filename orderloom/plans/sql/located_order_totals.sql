-- uses: shipments
SELECT
    order_id, seller_id, order_purchase_timestamp, order_delivered_customer_date,
    total_order_value, delivery_location_latitude, delivery_location_longitude
FROM shipments
