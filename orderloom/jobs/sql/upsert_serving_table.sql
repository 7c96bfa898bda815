-- uses: serving_rows_by_july, serving_rows
WITH updates AS (FROM serving_rows WHERE order_purchase_timestamp >= '2018-04-10')
SELECT *, 'kept' AS merge_action
FROM serving_rows_by_july
ANTI JOIN updates USING (order_id, seller_id)
UNION ALL
SELECT
    u.*,
    CASE WHEN t.order_id IS NULL THEN 'inserted' WHEN t = u THEN 'unchanged' ELSE 'updated' END
FROM updates u
LEFT JOIN serving_rows_by_july t ON t.order_id = u.order_id AND t.seller_id = u.seller_id
