WITH filled AS (
    UNPIVOT (SELECT 'raw_orders' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM raw_orders)
    ON COLUMNS(* EXCLUDE (table_name, n))
    UNION ALL
    UNPIVOT (SELECT 'raw_order_items' AS t, count(*) AS n, count(COLUMNS(*)) FROM raw_order_items)
    ON COLUMNS(* EXCLUDE (t, n))
    UNION ALL
    UNPIVOT (SELECT 'raw_sellers' AS t, count(*) AS n, count(COLUMNS(*)) FROM raw_sellers)
    ON COLUMNS(* EXCLUDE (t, n))
    UNION ALL
    UNPIVOT (SELECT 'raw_customers' AS t, count(*) AS n, count(COLUMNS(*)) FROM raw_customers)
    ON COLUMNS(* EXCLUDE (t, n))
    UNION ALL
    UNPIVOT (
        SELECT
            'raw_geolocation' AS t,
            count(*) AS n,
            count(COLUMNS('prefix|city|state')),
            count(*) FILTER (NOT isnan(geolocation_lat)) AS geolocation_lat,
            count(*) FILTER (NOT isnan(geolocation_lng)) AS geolocation_lng
        FROM raw_geolocation
    )
    ON COLUMNS(* EXCLUDE (t, n))
)
SELECT
    table_name, name AS column_name, n AS row_count, n - value AS missing_count, n = value AS passed
FROM filled
WHERE name NOT IN ('row_no', 'landed_at')
