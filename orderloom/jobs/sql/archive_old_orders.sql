-- uses: serving_rows
SELECT *, if(order_purchase_timestamp < '2018-01-15', 'archive', 'main') AS stored_in
FROM serving_rows
