-- uses: wanted_weather, complete_weather
SELECT
    zip, g.weather_date, d.cell_lat AS donor_cell_lat, d.cell_lon AS donor_cell_lon,
    mean_temp, precipitation
FROM (FROM wanted_weather ANTI JOIN complete_weather USING (cell_lat, cell_lon, weather_date)) g
LEFT JOIN complete_weather d
    ON d.weather_date = g.weather_date
    AND abs(d.cell_lat - g.cell_lat) <= 2 AND abs(d.cell_lon - g.cell_lon) <= 2
QUALIFY 1 = row_number() OVER (
    PARTITION BY zip, g.weather_date
    ORDER BY (d.cell_lat - g.cell_lat) ** 2 + (d.cell_lon - g.cell_lon) ** 2, d.cell_lat, d.cell_lon
)
