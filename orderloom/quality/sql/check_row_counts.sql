-- uses: clean_orders, seller_order_totals, located_order_totals, enriched_orders
SELECT
    strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month,
    count(*) AS order_rows,
    coalesce(sum(t.n), 0)::BIGINT AS total_rows,
    coalesce(sum(l.n), 0)::BIGINT AS located_rows,
    coalesce(sum(e.n), 0)::BIGINT AS enriched_rows,
    coalesce(sum(e.sellers), 0)::BIGINT AS enriched_keys,
    10 * enriched_keys >= 9 * total_rows AS loss_ok,
    enriched_rows = enriched_keys AS repeats_ok
FROM clean_orders
LEFT JOIN (SELECT order_id, count(*) AS n FROM seller_order_totals GROUP BY ALL) t USING (order_id)
LEFT JOIN (SELECT order_id, count(*) AS n FROM located_order_totals GROUP BY ALL) l USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) AS n, count(DISTINCT seller_id) AS sellers
    FROM enriched_orders
    GROUP BY ALL
) e USING (order_id)
GROUP BY purchase_month
