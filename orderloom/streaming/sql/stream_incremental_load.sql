-- uses: serving_rows
SELECT * FROM serving_rows
