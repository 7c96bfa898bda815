-- uses: enriched_orders
SELECT * FROM enriched_orders ORDER BY ALL LIMIT 3
