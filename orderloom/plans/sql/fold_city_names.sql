SELECT
    raw_city,
    coalesce(
        raw_city.lower().strip_accents()
            .replace('ß', 'ss').replace('æ', 'ae').replace('œ', 'oe').replace('ø', 'o')
            .replace(chr(160), ' ')
            .regexp_replace('^[\s\v\p{Z}]+|[\s\v\p{Z}]+$', '', 'g'),
        'nan'
    ) AS folded_city,
    count(*) AS row_count
FROM (
    SELECT geolocation_city AS raw_city FROM raw_geolocation
    UNION ALL
    SELECT seller_city FROM raw_sellers
)
GROUP BY raw_city
