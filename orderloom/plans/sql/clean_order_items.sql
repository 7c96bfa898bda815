SELECT order_id, order_item_id, product_id, seller_id, price, freight_value, row_no, landed_at
FROM raw_order_items
WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND product_id IS NOT NULL
    AND seller_id IS NOT NULL AND price IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY order_id, order_item_id)
