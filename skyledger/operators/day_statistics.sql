-- The nine means and three totals of a group of raw hours.
avg((temperature_2m - 32) * 5 / 9) AS avg_temperature_2m_24h,
avg(relative_humidity_2m) AS avg_relative_humidity_2m_24h,
avg((dew_point_2m - 32) * 5 / 9) AS avg_dew_point_2m_24h,
avg((apparent_temperature - 32) * 5 / 9) AS avg_apparent_temperature_24h,
avg((temperature_80m - 32) * 5 / 9) AS avg_temperature_80m_24h,
avg((temperature_120m - 32) * 5 / 9) AS avg_temperature_120m_24h,
avg(wind_speed_10m * 0.514444) AS avg_wind_speed_10m_24h,
avg(wind_speed_80m * 0.514444) AS avg_wind_speed_80m_24h,
avg(visibility * 0.3048) AS avg_visibility_24h,
coalesce(sum(rain * 25.4), 0) AS total_rain_24h,
coalesce(sum(showers * 25.4), 0) AS total_showers_24h,
coalesce(sum(snowfall * 25.4), 0) AS total_snowfall_24h
