-- uses: purchase_dates
SELECT
    trade_date,
    if(isnan(close_price), NULL, close_price) AS close_price,
    count(order_id) AS order_count
FROM market_closes
LEFT JOIN purchase_dates ON purchase_date = trade_date
WHERE trade_date >= (SELECT min(purchase_date) FROM purchase_dates)
    AND trade_date <= (SELECT max(purchase_date) FROM purchase_dates)
GROUP BY ALL
