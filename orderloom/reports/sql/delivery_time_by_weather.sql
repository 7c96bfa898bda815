-- uses: enriched_orders
SELECT
    CASE WHEN rain < 1 THEN 'dry' WHEN rain < 10 THEN 'light' ELSE 'heavy' END AS rain_band,
    CASE WHEN celsius < 18 THEN 'cool' WHEN celsius < 26 THEN 'mild' ELSE 'hot' END AS temp_band,
    count(*) AS shipments,
    avg(elapsed) AS mean_days,
    quantile_cont(elapsed, 0.5) AS median_days,
    quantile_cont(elapsed, 0.9) AS p90_days
FROM (
    SELECT
        delivery_date_precipitation_sum AS rain,
        delivery_date_mean_temp AS celsius,
        epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400 AS elapsed
    FROM enriched_orders
)
WHERE elapsed >= 0
GROUP BY ALL
