SELECT request_id, location_id, latitude, longitude,
       CASE WHEN daily IS NOT NULL THEN coalesce(array_to_string(daily, ','), '') END AS daily,
       CASE WHEN hourly IS NOT NULL THEN coalesce(array_to_string(hourly, ','), '') END AS hourly,
       timezone, (start_day - 1)::VARCHAR AS start_date, (end_day + 1)::VARCHAR AS end_date,
       temperature_unit, wind_speed_unit, precipitation_unit, 'unixtime' AS timeformat
FROM ({{checked_requests}})
WHERE reason IS NULL
