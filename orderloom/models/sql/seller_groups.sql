-- uses: clean_order_items
WITH RECURSIVE members AS (SELECT DISTINCT order_id, seller_id FROM clean_order_items),
links AS (
    SELECT a.seller_id, b.seller_id AS partner
    FROM members a
    JOIN members b ON a.order_id = b.order_id AND a.seller_id <> b.seller_id
    GROUP BY ALL
    HAVING count(*) >= 2
),
reached (seller_id, other) AS (
    SELECT seller_id, seller_id FROM members
    UNION
    SELECT r.seller_id, partner FROM reached r JOIN links l ON l.seller_id = other
)
SELECT
    seller_id,
    min(other) AS group_id,
    count(*) AS group_size,
    (SELECT count(*) FROM links l WHERE l.seller_id = r.seller_id) AS linked_sellers
FROM reached r
GROUP BY seller_id
