-- uses: csv_values
SELECT row_no, file_name, file_role, cells
FROM csv_values
WHERE fits AND NOT list_has_any(
    unreadable,
    CASE file_role
        WHEN 'orders' THEN ['order_purchase_timestamp', 'order_delivered_customer_date']
        WHEN 'order_items' THEN ['order_item_id', 'price', 'freight_value']
        WHEN 'geolocation' THEN ['geolocation_lat', 'geolocation_lng']
        ELSE []
    END
)
