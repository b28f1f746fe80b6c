SELECT location_id, time, fetch_id, fetched_at,
       min(fetched_at) OVER (PARTITION BY location_id, time) AS first_fetched_at,
       utc_offset_seconds, temperature_2m, relative_humidity_2m, dew_point_2m, apparent_temperature, temperature_80m,
       temperature_120m, wind_speed_10m, wind_speed_80m, wind_direction_10m, wind_direction_80m, visibility,
       evapotranspiration, weather_code, soil_temperature_0cm, soil_temperature_6cm, rain, showers, snowfall
FROM ({{clean_readings}})
QUALIFY row_number() OVER (PARTITION BY location_id, time ORDER BY fetched_at DESC, fetch_id DESC) = 1
