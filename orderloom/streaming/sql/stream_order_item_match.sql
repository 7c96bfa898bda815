SELECT
    i.row_no AS item_row_no,
    o.row_no AS order_row_no,
    order_id,
    seller_id,
    price,
    epoch_us(o.landed_at) // 1000000 - epoch_us(i.landed_at) // 1000000 AS wait_seconds
FROM raw_order_items i
JOIN raw_orders o USING (order_id)
WHERE order_status = 'delivered'
    AND epoch_us(o.landed_at) - epoch_us(i.landed_at) BETWEEN -7 * 86400000000 AND 60 * 86400000000
