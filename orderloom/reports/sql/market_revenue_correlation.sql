-- uses: enriched_orders
SELECT
    seller_id,
    count(*) AS day_count,
    avg(revenue) AS mean_revenue,
    avg(close) AS mean_close,
    if(count(DISTINCT revenue) > 1 AND count(DISTINCT close) > 1, corr(revenue, close), NULL)
        AS correlation
FROM (
    SELECT
        seller_id,
        order_purchase_timestamp::DATE,
        market_sentiment_on_purchase_date AS close,
        sum(total_order_value)::DOUBLE AS revenue
    FROM enriched_orders
    WHERE market_sentiment_on_purchase_date BETWEEN 1000 AND 5000
    GROUP BY ALL
)
GROUP BY seller_id
HAVING count(*) >= 10
