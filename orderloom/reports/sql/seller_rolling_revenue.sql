-- uses: seller_order_totals
WITH days AS (
    SELECT
        seller_id,
        order_purchase_timestamp::DATE AS purchase_date,
        sum(total_order_value)::DECIMAL(18, 2) AS revenue
    FROM seller_order_totals
    GROUP BY ALL
)
SELECT
    d.*,
    sum(e.revenue) FILTER (d.purchase_date - e.purchase_date < 7)::DECIMAL(18, 2) AS revenue_7d,
    sum(e.revenue) FILTER (d.purchase_date - e.purchase_date < 30)::DECIMAL(18, 2) AS revenue_30d,
    sum(e.revenue)::DECIMAL(18, 2) AS revenue_to_date
FROM days d
JOIN days e ON e.seller_id = d.seller_id AND e.purchase_date <= d.purchase_date
GROUP BY ALL
