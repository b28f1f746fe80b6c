-- The eleven last readings of a group of raw hours, by their column recency. arg_max skips missing values.
(arg_max(temperature_2m, recency) - 32) * 5 / 9 AS temperature_2m_celsius,
(arg_max(apparent_temperature, recency) - 32) * 5 / 9 AS apparent_temperature_celsius,
(arg_max(temperature_80m, recency) - 32) * 5 / 9 AS temperature_80m_celsius,
(arg_max(temperature_120m, recency) - 32) * 5 / 9 AS temperature_120m_celsius,
(arg_max(soil_temperature_0cm, recency) - 32) * 5 / 9 AS soil_temperature_0cm_celsius,
(arg_max(soil_temperature_6cm, recency) - 32) * 5 / 9 AS soil_temperature_6cm_celsius,
arg_max(rain, recency) * 25.4 AS rain_mm,
arg_max(showers, recency) * 25.4 AS showers_mm,
arg_max(snowfall, recency) * 25.4 AS snowfall_mm,
arg_max(wind_speed_10m, recency) * 0.514444 AS wind_speed_10m_m_per_s,
arg_max(wind_speed_80m, recency) * 0.514444 AS wind_speed_80m_m_per_s
