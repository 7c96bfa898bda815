-- uses: timed_shipments
SELECT DISTINCT zip, cell_lat, cell_lon, delivered_utc::DATE AS weather_date FROM timed_shipments
