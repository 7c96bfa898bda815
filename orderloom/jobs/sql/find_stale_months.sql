-- uses: serving_rows_by_july, serving_rows
WITH keys AS (
    SELECT
        strftime(r.order_purchase_timestamp, '%Y-%m') AS purchase_month,
        bool_or(is_stored) AS stored,
        bool_or(NOT is_stored) AS fresh,
        count(DISTINCT r) AS versions
    FROM (
        SELECT r, true AS is_stored FROM serving_rows_by_july r
        UNION ALL
        SELECT r, false FROM serving_rows r
    )
    GROUP BY purchase_month, r.order_id, r.seller_id
)
SELECT
    purchase_month,
    count(*) FILTER (stored AND fresh AND versions = 1) AS current_rows,
    count(*) FILTER (versions = 2) AS changed_rows,
    count(*) FILTER (NOT stored) AS missing_rows,
    count(*) FILTER (NOT fresh) AS obsolete_rows,
    current_rows < count(*) AS is_stale
FROM keys
GROUP BY purchase_month
