WITH errors AS (
    SELECT location_id, floor(forecast.lead_seconds / 86400)::INT AS lead_days,
           unnest(['temperature_2m', 'wind_speed_10m', 'rain']) AS variable_name,
           unnest([(forecast.temperature_2m - outcome.temperature_2m) * 5 / 9,
                   (forecast.wind_speed_10m - outcome.wind_speed_10m) * 0.514444,
                   (forecast.rain - outcome.rain) * 25.4]) AS miss
    FROM (SELECT DISTINCT * FROM ({{clean_readings}})) AS forecast
    JOIN ({{current_hours}}) AS outcome USING (location_id, time)
    WHERE forecast.lead_seconds > 0 AND outcome.lead_seconds <= 0
)
SELECT location_id, variable_name, lead_days, count(*) AS pairs, avg(miss) AS bias, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse
FROM errors
WHERE miss IS NOT NULL
GROUP BY ALL
