-- uses: conform_serving_schema
SELECT * EXCLUDE (reject_reason) FROM conform_serving_schema WHERE reject_reason IS NULL
