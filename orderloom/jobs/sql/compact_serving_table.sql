-- uses: serving_rows_by_july, serving_rows
SELECT * FROM serving_rows_by_july
UNION ALL
SELECT * FROM serving_rows ANTI JOIN serving_rows_by_july USING (order_id, seller_id)
