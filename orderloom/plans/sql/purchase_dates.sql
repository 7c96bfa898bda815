-- uses: order_times_utc
SELECT order_id, purchase_utc::DATE AS purchase_date
FROM order_times_utc
WHERE purchase_check = 'ok' AND delivered_check = 'ok'
