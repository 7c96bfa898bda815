-- uses: seller_order_totals
WITH ranked AS (
    SELECT
        *,
        row_number() OVER by_revenue AS seller_rank,
        (sum(revenue) OVER by_revenue)::DECIMAL(18, 2) AS cumulative_revenue,
        sum(revenue) OVER () AS everything
    FROM (
        SELECT seller_id, sum(total_order_value)::DECIMAL(18, 2) AS revenue
        FROM seller_order_totals
        GROUP BY seller_id
    )
    WINDOW by_revenue AS (ORDER BY revenue DESC, seller_id)
)
SELECT
    * EXCLUDE (everything),
    CASE
        WHEN cumulative_revenue - revenue < 0.80 * everything THEN 'A'
        WHEN cumulative_revenue - revenue < 0.95 * everything THEN 'B'
        ELSE 'C'
    END AS tier
FROM ranked
