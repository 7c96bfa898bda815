-- uses: clean_orders
SELECT
    order_id,
    last(order_status ORDER BY row_no) AS latest_status,
    count(*) AS row_count,
    timezone('UTC', min(landed_at)) AS first_landed_at,
    timezone('UTC', max(landed_at)) AS last_landed_at,
    order_id IN (SELECT order_id FROM clean_orders) AS is_ready
FROM raw_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
