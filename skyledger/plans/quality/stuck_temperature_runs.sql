WITH marked AS (
    SELECT *, coalesce(time - lag(time) OVER series = 3600 AND temperature_2m = lag(temperature_2m) OVER series, false)
               AS repeats
    FROM ({{current_hours}})
    WINDOW series AS (PARTITION BY location_id ORDER BY time)
)
SELECT location_id, min(time) AS start_time, max(time) AS end_time, count(*) AS hours,
       min(temperature_2m) AS temperature_f, count(DISTINCT fetch_id) AS fetches
FROM (SELECT *, sum((NOT repeats)::INT) OVER (PARTITION BY location_id ORDER BY time) AS run FROM marked)
GROUP BY location_id, run
HAVING count(*) >= 6
