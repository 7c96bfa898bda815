-- uses: clean_orders
WITH calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS purchase_date
    FROM (SELECT order_purchase_timestamp::DATE AS day FROM clean_orders)
),
days AS (
    SELECT purchase_date, count(order_id) AS order_count
    FROM calendar
    LEFT JOIN clean_orders ON order_purchase_timestamp::DATE = purchase_date
    GROUP BY purchase_date
),
compared AS (
    SELECT *, if(count(*) OVER weeks = 28, median(order_count::DOUBLE) OVER weeks, NULL) AS expected
    FROM days
    WINDOW weeks AS (ORDER BY purchase_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT
    *,
    CASE
        WHEN expected IS NULL THEN 'unknown'
        WHEN order_count > 2 * expected THEN 'high'
        WHEN order_count < expected / 2 THEN 'low'
        ELSE 'ok'
    END AS verdict
FROM compared
