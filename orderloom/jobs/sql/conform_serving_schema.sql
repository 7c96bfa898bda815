-- uses: conformed_shipments
SELECT * EXCLUDE (cell_lat, cell_lon) FROM conformed_shipments
