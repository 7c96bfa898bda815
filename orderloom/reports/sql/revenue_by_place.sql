-- uses: shipments
SELECT
    ['zip', 'city', 'state', 'all'][bit_count(grouping(delivery_state, delivery_city, zip)) + 1]
        AS place_level,
    delivery_state,
    delivery_city,
    zip,
    sum(total_order_value)::DECIMAL(18, 2) AS revenue,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT seller_id) AS seller_count
FROM shipments
GROUP BY ROLLUP (delivery_state, delivery_city, zip)
HAVING count(*) > 0
