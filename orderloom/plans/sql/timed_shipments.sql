-- uses: shipments, order_times_utc
SELECT s.*, purchase_utc, delivered_utc
FROM shipments s
JOIN order_times_utc USING (order_id)
WHERE purchase_check = 'ok' AND delivered_check = 'ok'
