-- uses: enriched_orders
SELECT * FROM enriched_orders
