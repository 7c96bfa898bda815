SELECT
    landed_date,
    count(*) AS row_count,
    count(*) FILTER (order_id IS NULL OR customer_id IS NULL) AS missing_key,
    count(*) FILTER (order_status = 'delivered') AS delivered_rows,
    count(*) FILTER (
        order_status = 'delivered'
        AND (order_purchase_timestamp IS NULL OR order_delivered_customer_date IS NULL)
    ) AS incomplete_rows,
    count(*) FILTER (order_delivered_customer_date < order_purchase_timestamp) AS reversed_rows,
    count(*) FILTER (landed_date - order_delivered_customer_date::DATE > 7) AS late_rows
FROM (SELECT *, timezone('UTC', landed_at)::DATE AS landed_date FROM raw_orders)
GROUP BY landed_date
