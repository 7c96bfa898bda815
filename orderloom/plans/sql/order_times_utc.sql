-- uses: clean_orders
WITH walls AS (
    SELECT order_purchase_timestamp AS wall FROM clean_orders
    UNION
    SELECT order_delivered_customer_date FROM clean_orders
),
candidates AS (
    SELECT wall, timezone('America/Sao_Paulo', wall) + to_hours(unnest([-1, 0, 1])) AS instant
    FROM walls
),
readings AS (
    SELECT
        wall,
        count(*) FILTER (timezone('America/Sao_Paulo', instant) = wall) AS times_shown,
        min(instant) FILTER (timezone('America/Sao_Paulo', instant) = wall) AS instant
    FROM candidates
    GROUP BY wall
)
SELECT
    order_id,
    if(p.times_shown = 1, timezone('UTC', p.instant), NULL) AS purchase_utc,
    if(d.times_shown = 1, timezone('UTC', d.instant), NULL) AS delivered_utc,
    ['skipped', 'ok', 'repeated'][p.times_shown + 1] AS purchase_check,
    ['skipped', 'ok', 'repeated'][d.times_shown + 1] AS delivered_check
FROM clean_orders
JOIN readings p ON p.wall = order_purchase_timestamp
JOIN readings d ON d.wall = order_delivered_customer_date
