SELECT location_id, fetch_id, sun.time AS day_time, count(*) AS daylight_readings,
       avg((temperature_2m - 32) * 5 / 9) AS avg_temperature_2m_daylight,
       coalesce(sum(rain * 25.4), 0) AS total_rain_daylight
FROM (SELECT DISTINCT * FROM ({{clean_readings}})) AS hours
JOIN (SELECT DISTINCT * FROM daily_sun) AS sun USING (location_id, fetch_id)
WHERE hours.time BETWEEN sunrise AND sunset
GROUP BY ALL
