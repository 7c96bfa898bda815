-- uses: seller_order_totals, clean_order_items
WITH shares AS (
    SELECT
        order_id,
        seller_id,
        total_order_value,
        count(*) AS items,
        count(*) FILTER (freight_value IS NULL) AS lacking,
        sum(price) FILTER (freight_value IS NULL) AS omitted
    FROM seller_order_totals
    JOIN clean_order_items USING (order_id, seller_id)
    GROUP BY ALL
)
SELECT
    seller_id,
    sum(lacking)::BIGINT AS items_affected,
    sum(omitted)::DECIMAL(18, 2) AS omitted_price,
    count(*) FILTER (lacking > 0) AS orders_affected,
    count(*) FILTER (lacking = items) AS orders_zeroed,
    sum(total_order_value)::DECIMAL(18, 2) AS reported_value
FROM shares
GROUP BY seller_id
HAVING sum(lacking) > 0
