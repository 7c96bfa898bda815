-- uses: seller_order_totals, clean_orders, clean_sellers
WITH months AS (
    SELECT
        seller_id,
        date_trunc('month', order_purchase_timestamp) AS first_day,
        count(*) AS order_count,
        count(DISTINCT customer_id) AS customer_count,
        sum(total_order_value)::DECIMAL(18, 2) AS revenue,
        avg(epoch(order_delivered_customer_date - order_purchase_timestamp)) / 86400
            AS mean_delivery_days,
        count(*) FILTER (order_delivered_customer_date::DATE > order_estimated_delivery_date)
            AS late_orders
    FROM seller_order_totals
    JOIN (SELECT order_id, order_estimated_delivery_date FROM clean_orders) USING (order_id)
    GROUP BY ALL
)
SELECT
    m.seller_id,
    strftime(m.first_day, '%Y-%m') AS purchase_month,
    seller_city,
    m.* EXCLUDE (seller_id, first_day),
    (m.revenue - p.revenue)::DECIMAL(18, 2) AS revenue_change
FROM months m
LEFT JOIN months p ON p.seller_id = m.seller_id AND p.first_day = m.first_day - INTERVAL 1 MONTH
LEFT JOIN clean_sellers s ON s.seller_id = m.seller_id
