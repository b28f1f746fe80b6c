WITH sun AS ({{current_sun}})
SELECT evening.location_id, evening.date, (morning.sunrise - evening.sunset) / 3600 AS night_hours,
       count(*) AS readings, avg((temperature_2m - 32) * 5 / 9) AS avg_temperature_c,
       min((temperature_2m - 32) * 5 / 9) AS min_temperature_c, coalesce(sum(rain * 25.4), 0) AS rain_mm
FROM sun AS evening
JOIN sun AS morning ON morning.location_id = evening.location_id AND morning.date = evening.date + 1
JOIN ({{current_hours}}) AS hours
  ON hours.location_id = evening.location_id AND hours.time > evening.sunset AND hours.time < morning.sunrise
WHERE morning.sunrise - evening.sunset BETWEEN 1 AND 86400
GROUP BY ALL
