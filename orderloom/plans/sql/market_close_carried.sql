-- uses: purchase_dates
WITH days AS (
    SELECT purchase_date, min(order_id) AS first_order_id, count(*) AS order_count
    FROM purchase_dates
    GROUP BY purchase_date
),
sourced AS (
    SELECT days.*, last_value(trade_date IGNORE NULLS) OVER (ORDER BY first_order_id) AS source_date
    FROM days
    LEFT JOIN market_closes ON trade_date = purchase_date
)
SELECT
    sourced.*,
    if(isnan(close_price), NULL, close_price) AS close_price,
    coalesce(source_date > purchase_date, false) AS from_future
FROM sourced
LEFT JOIN market_closes ON trade_date = source_date
