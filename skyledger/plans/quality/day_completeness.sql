WITH delivered AS (
    SELECT location_id, date, count(*) AS delivered_rows, count(DISTINCT time) AS hours
    FROM ({{clean_readings}}) GROUP BY ALL
), filled AS (
    SELECT location_id, date,
           count(temperature_2m + relative_humidity_2m + dew_point_2m + apparent_temperature + temperature_80m
                 + temperature_120m + wind_speed_10m + wind_speed_80m + visibility + soil_temperature_0cm
                 + soil_temperature_6cm + rain + showers + snowfall) AS full_hours
    FROM ({{current_hours}}) GROUP BY ALL
), sun AS (
    SELECT location_id, date, count(DISTINCT time) AS sun_times FROM ({{clean_sun}}) GROUP BY ALL
)
SELECT *, CASE WHEN hours = 0 THEN 'no_hours' WHEN sun_times = 0 THEN 'no_sun' WHEN hours < 24 THEN 'short'
               WHEN full_hours < hours THEN 'holes' ELSE 'complete' END AS status
FROM (
    SELECT location_id, date, coalesce(delivered_rows, 0) AS delivered_rows, coalesce(hours, 0) AS hours,
           coalesce(full_hours, 0) AS full_hours, coalesce(sun_times, 0) AS sun_times
    FROM delivered JOIN filled USING (location_id, date) FULL JOIN sun USING (location_id, date)
)
