-- uses: missing_tokens
-- On its way through CSV, text that spells a missing value becomes null.
WITH
    tokens AS (SELECT list(token) FROM missing_tokens),
    raw_orders AS (
        SELECT if(list_contains((FROM tokens), COLUMNS(*)::VARCHAR), NULL, COLUMNS(*))
        FROM raw_orders
    ),
    raw_order_items AS (
        SELECT if(list_contains((FROM tokens), COLUMNS(*)::VARCHAR), NULL, COLUMNS(*))
        FROM raw_order_items
    ),
    raw_customers AS (
        SELECT if(list_contains((FROM tokens), COLUMNS(*)::VARCHAR), NULL, COLUMNS(*))
        FROM raw_customers
    ),
    raw_geolocation AS (
        SELECT if(list_contains((FROM tokens), COLUMNS(*)::VARCHAR), NULL, COLUMNS(*))
        FROM raw_geolocation
    )
SELECT * FROM ({{carried_enriched_orders}})
