-- uses: serving_rows
SELECT *
FROM serving_rows
WHERE order_purchase_timestamp >= '2017-11-20' AND order_purchase_timestamp < '2018-01-10'
