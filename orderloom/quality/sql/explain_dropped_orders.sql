-- uses: enriched_orders, purchase_dates, market_close_asof
SELECT
    order_id,
    CASE
        WHEN NOT was_delivered THEN 'not_delivered'
        WHEN row_no IS NULL THEN 'missing_time'
        WHEN order_id NOT IN (SELECT order_id FROM clean_order_items) THEN 'no_items'
        WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM clean_customers)
            THEN 'no_customer'
        WHEN order_id NOT IN (SELECT order_id FROM shipments) THEN 'no_location'
        WHEN order_id NOT IN (SELECT order_id FROM purchase_dates) THEN 'clock_change'
        WHEN order_id IN (SELECT order_id FROM market_close_asof WHERE close_price IS NULL)
            THEN 'no_close'
        ELSE 'no_weather'
    END AS reason
FROM (
    SELECT order_id, bool_or(order_status IS NOT DISTINCT FROM 'delivered') AS was_delivered
    FROM raw_orders
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
LEFT JOIN clean_orders USING (order_id)
WHERE order_id NOT IN (SELECT order_id FROM enriched_orders)
