SELECT
    cell_lat,
    cell_lon,
    coalesce(if(isnan(min_temp), NULL, min_temp), '-inf') AS min_temp,
    coalesce(if(isnan(max_temp), NULL, max_temp), 'inf') AS max_temp,
    coalesce(if(isnan(max_precipitation), NULL, max_precipitation), 'inf') AS max_precipitation
FROM weather_bounds
