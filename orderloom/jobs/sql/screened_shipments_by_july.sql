WITH
    raw_orders AS (FROM raw_orders WHERE landed_at < TIMESTAMPTZ '2018-07-01 00:00:00+00'),
    raw_order_items AS (FROM raw_order_items WHERE landed_at < TIMESTAMPTZ '2018-07-01 00:00:00+00')
SELECT * FROM ({{screened_shipments}})
