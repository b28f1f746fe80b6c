SELECT location_id, date,
       avg(-wind_speed_10m * 0.514444 * sin(radians(wind_direction_10m))) AS wind_east_10m,
       avg(-wind_speed_10m * 0.514444 * cos(radians(wind_direction_10m))) AS wind_north_10m,
       avg(-wind_speed_80m * 0.514444 * sin(radians(wind_direction_80m))) AS wind_east_80m,
       avg(-wind_speed_80m * 0.514444 * cos(radians(wind_direction_80m))) AS wind_north_80m,
       coalesce(sum(evapotranspiration * 25.4), 0) AS evapotranspiration_mm,
       first(weather_code ORDER BY frequency DESC, weather_code DESC) AS usual_code,
       max(weather_code) AS worst_code
FROM (
    SELECT *, count(weather_code) OVER (PARTITION BY location_id, date, weather_code) AS frequency
    FROM ({{current_hours}})
)
GROUP BY ALL
