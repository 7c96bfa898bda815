-- uses: serving_rows_by_july, serving_rows
SELECT * EXCLUDE (load_no), strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, load_no
FROM (
    SELECT *, 1 AS load_no FROM serving_rows_by_july
    UNION ALL
    SELECT *, 2 FROM serving_rows WHERE order_purchase_timestamp >= '2018-05-01'
)
QUALIFY load_no = max(load_no) OVER (PARTITION BY purchase_month)
