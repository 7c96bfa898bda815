-- uses: clean_order_items
SELECT
    seller_id,
    timezone('UTC', landed_at)::DATE AS landed_date,
    count(*) AS item_count,
    coalesce(sum(price + freight_value), 0)::DECIMAL(18, 2) AS revenue
FROM clean_order_items
GROUP BY ALL
