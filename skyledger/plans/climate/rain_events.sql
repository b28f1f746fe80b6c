WITH wet AS (
    SELECT *, time - lag(time) OVER (PARTITION BY location_id ORDER BY time) AS pause
    FROM (SELECT location_id, time, (greatest(rain, 0) + greatest(showers, 0)) * 25.4 AS water FROM ({{current_hours}}))
    WHERE water > 0
)
SELECT location_id, min(time) AS start_time, max(time) AS end_time, count(*) AS wet_hours, sum(water) AS total_mm,
       max(water) AS peak_mm, max(pause) FILTER (pause > 21600) AS pause_seconds
FROM (SELECT *, count(*) FILTER (pause > 21600) OVER (PARTITION BY location_id ORDER BY time) AS event FROM wet)
GROUP BY location_id, event
