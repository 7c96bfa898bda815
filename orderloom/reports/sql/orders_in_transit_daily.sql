-- uses: shipments
SELECT
    delivery_state,
    transit_date,
    count(*) AS shipments,
    sum(total_order_value)::DECIMAL(18, 2) AS value_in_transit
FROM (
    SELECT
        *,
        unnest(range(
            order_purchase_timestamp::DATE, order_delivered_customer_date::DATE, INTERVAL 1 DAY
        ))::DATE AS transit_date
    FROM shipments
)
GROUP BY ALL
