SELECT location_id, hour(make_timestamp((time + utc_offset_seconds) * 1000000))::INT AS local_hour,
       count(*) AS readings, avg((temperature_2m - 32) * 5 / 9) AS avg_temperature_c,
       avg(wind_speed_10m * 0.514444) AS avg_wind_10m, avg(wind_speed_80m * 0.514444) AS avg_wind_80m,
       avg((temperature_80m > temperature_2m)::INT) AS inversion_share
FROM ({{current_hours}})
WHERE utc_offset_seconds IS NOT NULL
GROUP BY ALL
