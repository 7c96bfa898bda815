SELECT cell_lat, cell_lon, weather_date, mean_temp, precipitation
FROM weather_days
WHERE NOT isnan(mean_temp) AND NOT isnan(precipitation)
