-- uses: screened_shipments_by_july, screened_shipments
WITH later AS (
    SELECT *, 'merge' AS written_by
    FROM screened_shipments
    WHERE order_purchase_timestamp::DATE >= '2018-04-10'
    UNION ALL
    SELECT *, 'backfill'
    FROM screened_shipments
    WHERE order_purchase_timestamp::DATE BETWEEN '2018-01-20' AND '2018-03-25'
)
SELECT * EXCLUDE (quarantined), quarantined
FROM later
UNION ALL
SELECT * EXCLUDE (quarantined), 'incremental', quarantined
FROM screened_shipments_by_july
ANTI JOIN later USING (order_id, seller_id)
WHERE order_purchase_timestamp::DATE NOT BETWEEN '2018-01-20' AND '2018-03-25'
