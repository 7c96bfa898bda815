SELECT customer_id, customer_zip_code_prefix
FROM raw_customers
WHERE customer_id IS NOT NULL AND customer_zip_code_prefix IS NOT NULL
