SELECT location_id, date, count(*) AS hours,
       (min(temperature_2m) - 32) * 5 / 9 AS min_temperature_c,
       first(time ORDER BY temperature_2m, time) FILTER (temperature_2m IS NOT NULL) AS coldest_time,
       (max(temperature_2m) - 32) * 5 / 9 AS max_temperature_c,
       first(time ORDER BY temperature_2m DESC, time) FILTER (temperature_2m IS NOT NULL) AS warmest_time,
       max(wind_speed_10m) * 0.514444 AS max_wind_m_per_s,
       first(time ORDER BY wind_speed_10m DESC, time) FILTER (wind_speed_10m IS NOT NULL) AS windiest_time
FROM ({{current_hours}})
GROUP BY ALL
