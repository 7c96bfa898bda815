-- uses: clean_orders, clean_order_items, clean_sellers, clean_customers, clean_geolocation
WITH counts (table_name, rows_in, complete, usable, rows_out) AS (
    SELECT
        'raw_orders',
        count(*),
        count(order_id || order_purchase_timestamp || order_delivered_customer_date),
        count(order_id || order_purchase_timestamp || order_delivered_customer_date)
            FILTER (order_status = 'delivered'),
        (SELECT count(*) FROM clean_orders)
    FROM raw_orders
    UNION ALL
    SELECT
        'raw_order_items',
        count(*),
        count(order_id || order_item_id || product_id || seller_id || price) AS complete,
        complete,
        (SELECT count(*) FROM clean_order_items)
    FROM raw_order_items
    UNION ALL
    SELECT
        'raw_sellers', count(*), count(seller_id), count(seller_id),
        (SELECT count(*) FROM clean_sellers)
    FROM raw_sellers
    UNION ALL
    SELECT
        'raw_customers', count(*), count(customer_id || customer_zip_code_prefix) AS complete,
        complete, (SELECT count(*) FROM clean_customers)
    FROM raw_customers
    UNION ALL
    SELECT
        'raw_geolocation',
        count(*),
        count(geolocation_zip_code_prefix)
            FILTER (NOT isnan(geolocation_lat) AND NOT isnan(geolocation_lng)),
        (SELECT count(*) FROM clean_geolocation),
        (SELECT count(*) FROM clean_geolocation)
    FROM raw_geolocation
)
SELECT
    table_name,
    rows_in,
    rows_in - complete AS dropped_missing,
    complete - usable AS dropped_invalid,
    usable - rows_out AS dropped_repeat,
    rows_out
FROM counts
