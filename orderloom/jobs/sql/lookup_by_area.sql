-- uses: serving_rows
SELECT *
FROM serving_rows
WHERE delivery_location_latitude BETWEEN -23.5 AND -22
    AND delivery_location_longitude BETWEEN -47.5 AND -45
