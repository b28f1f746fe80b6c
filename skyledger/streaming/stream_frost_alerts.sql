WITH forecasts AS (
    SELECT *, row_number() OVER (PARTITION BY location_id, time ORDER BY fetched_at DESC, fetch_id DESC) = 1
               AS is_newest
    FROM ({{clean_readings}}) WHERE lead_seconds > 0 AND temperature_2m IS NOT NULL
)
SELECT location_id, date, min(fetched_at) FILTER (temperature_2m <= 32) AS raised_at,
       count(*) FILTER (is_newest AND temperature_2m <= 32) AS frost_hours,
       min((temperature_2m - 32) * 5 / 9) FILTER (is_newest) AS min_temperature_c,
       CASE WHEN frost_hours > 0 THEN 'standing' ELSE 'withdrawn' END AS status
FROM forecasts
GROUP BY location_id, date
HAVING raised_at IS NOT NULL
