-- uses: fold_city_names
SELECT seller_id, seller_zip_code_prefix, folded_city AS seller_city, row_no
FROM raw_sellers s
JOIN fold_city_names ON s.seller_city IS NOT DISTINCT FROM raw_city
WHERE seller_id IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY seller_id)
