-- uses: shipments
WITH RECURSIVE dense AS (
    SELECT
        floor(10 * delivery_location_latitude)::INT AS square_lat,
        floor(10 * delivery_location_longitude)::INT AS square_lon,
        count(DISTINCT order_id) AS order_count
    FROM shipments
    GROUP BY ALL
    HAVING order_count >= 5
),
reached (square_lat, square_lon, lat, lon) AS (
    SELECT square_lat, square_lon, square_lat, square_lon FROM dense
    UNION
    SELECT r.square_lat, r.square_lon, d.square_lat, d.square_lon
    FROM reached r
    JOIN dense d
        ON d.square_lat BETWEEN lat - 1 AND lat + 1 AND d.square_lon BETWEEN lon - 1 AND lon + 1
)
SELECT
    dense.*,
    first(lat ORDER BY lat, lon) AS hotspot_lat,
    first(lon ORDER BY lat, lon) AS hotspot_lon,
    count(*) AS hotspot_squares
FROM dense
JOIN reached USING (square_lat, square_lon)
GROUP BY ALL
