-- uses: enriched_orders
-- Providers that answer from the archives give what the archives give directly.
SELECT * FROM enriched_orders
