-- uses: serving_rows
WITH sizes AS (SELECT seller_id, count(*) AS n FROM serving_rows GROUP BY seller_id)
SELECT *
FROM serving_rows
WHERE seller_id IN (
    (SELECT seller_id FROM sizes ORDER BY n DESC, seller_id LIMIT 1),
    (SELECT seller_id FROM sizes ORDER BY n, seller_id LIMIT 1)
)
