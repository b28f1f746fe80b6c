SELECT location_id, fetch_id, count(*) AS landed_rows, min(time) AS first_time, max(time) AS last_time,
       count(*) FILTER (lead_seconds > 0) AS forecast_rows,
       count(*) FILTER (temperature_2m IS NULL) AS missing_temperatures
FROM (SELECT DISTINCT * FROM ({{clean_readings}}))
GROUP BY ALL
