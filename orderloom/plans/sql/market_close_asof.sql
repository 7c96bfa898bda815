-- uses: purchase_dates, known_closes
SELECT
    order_id, purchase_date, trade_date, close_price, (purchase_date - trade_date)::INT AS age_days
FROM purchase_dates
LEFT JOIN known_closes ON trade_date BETWEEN purchase_date - 90 AND purchase_date
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY trade_date DESC) = 1
