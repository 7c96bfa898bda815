-- uses: csv_records, csv_headers, missing_tokens
-- Each data line with a map of its readable values and the names of its unreadable ones.
WITH data_lines AS (
    SELECT *, coalesce(len(fields) <= len(header), false) AS fits
    FROM csv_records
    JOIN csv_headers USING (file_name)
    WHERE NOT is_header
),
cells AS (
    SELECT row_no, name, fields[list_position(header, name)] AS cell
    FROM (SELECT *, unnest(list_distinct(header)) AS name FROM data_lines WHERE fits)
),
judged AS (
    SELECT
        *,
        CASE
            WHEN name IN ('order_purchase_timestamp', 'order_delivered_customer_date')
                THEN strftime(try_cast(cell AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                    IS NOT DISTINCT FROM cell
            WHEN name = 'order_item_id'
                THEN regexp_full_match(cell, '\d+') AND try_cast(cell AS BIGINT) IS NOT NULL
            WHEN name IN ('price', 'freight_value')
                THEN regexp_full_match(cell, '-?\d{1,10}(\.\d{1,2})?')
            WHEN name IN ('geolocation_lat', 'geolocation_lng')
                THEN regexp_full_match(cell, '-?\d+(\.\d+)?')
            ELSE true
        END AS readable
    FROM cells
    WHERE cell NOT IN (SELECT token FROM missing_tokens)
),
gathered AS (
    SELECT
        row_no,
        map_from_entries(list((name, cell)) FILTER (readable)) AS cells,
        list(name) FILTER (NOT readable) AS unreadable
    FROM judged
    GROUP BY row_no
)
SELECT row_no, file_name, file_role, header, fits, cells, coalesce(unreadable, []) AS unreadable
FROM data_lines
LEFT JOIN gathered USING (row_no)
