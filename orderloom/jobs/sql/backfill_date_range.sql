-- uses: serving_rows_by_april, serving_rows
SELECT *, false AS backfilled
FROM serving_rows_by_april
WHERE order_purchase_timestamp::DATE NOT BETWEEN '2018-01-20' AND '2018-03-25'
UNION ALL
SELECT *, true
FROM serving_rows
WHERE order_purchase_timestamp::DATE BETWEEN '2018-01-20' AND '2018-03-25'
