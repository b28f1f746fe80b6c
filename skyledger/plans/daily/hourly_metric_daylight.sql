SELECT location_id, make_timestamp(hours.time * 1000000) AS hour_at, date,
       make_timestamp(sunrise * 1000000) AS sunrise_at, make_timestamp(sunset * 1000000) AS sunset_at,
       coalesce(hours.time BETWEEN sunrise AND sunset, false) AS is_daylight,
       (temperature_2m - 32) * 5 / 9 AS temperature_2m_celsius,
       (apparent_temperature - 32) * 5 / 9 AS apparent_temperature_celsius,
       (temperature_80m - 32) * 5 / 9 AS temperature_80m_celsius,
       (temperature_120m - 32) * 5 / 9 AS temperature_120m_celsius,
       (soil_temperature_0cm - 32) * 5 / 9 AS soil_temperature_0cm_celsius,
       (soil_temperature_6cm - 32) * 5 / 9 AS soil_temperature_6cm_celsius,
       rain * 25.4 AS rain_mm, showers * 25.4 AS showers_mm, snowfall * 25.4 AS snowfall_mm,
       wind_speed_10m * 0.514444 AS wind_speed_10m_m_per_s, wind_speed_80m * 0.514444 AS wind_speed_80m_m_per_s,
       (dew_point_2m - 32) * 5 / 9 AS dew_point_2m_celsius, visibility * 0.3048 AS visibility_m, relative_humidity_2m
FROM ({{current_hours}}) AS hours LEFT JOIN ({{current_sun}}) USING (location_id, date)
