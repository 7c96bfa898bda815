-- uses: shipments
SELECT
    delivery_state,
    row_number() OVER (
        PARTITION BY delivery_state ORDER BY sum(total_order_value) DESC, seller_id
    )::INT AS seller_rank,
    seller_id,
    sum(total_order_value)::DECIMAL(18, 2) AS revenue,
    count(DISTINCT order_id) AS order_count
FROM shipments
GROUP BY delivery_state, seller_id
QUALIFY seller_rank <= 10
