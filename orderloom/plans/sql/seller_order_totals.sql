-- uses: clean_orders, clean_order_items
SELECT
    order_id, seller_id, customer_id, order_purchase_timestamp, order_delivered_customer_date,
    coalesce(sum(price + freight_value), 0)::DECIMAL(18, 2) AS total_order_value
FROM clean_order_items
JOIN clean_orders USING (order_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
