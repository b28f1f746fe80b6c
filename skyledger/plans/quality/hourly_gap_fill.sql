WITH readings AS (
    SELECT location_id, time, (temperature_2m - 32) * 5 / 9 AS value
    FROM ({{current_hours}}) WHERE temperature_2m IS NOT NULL
), grid AS (
    SELECT location_id, unnest(range(ceil(min(time) / 3600)::BIGINT * 3600, max(time) + 1, 3600)) AS time
    FROM readings GROUP BY location_id
)
SELECT grid.location_id, grid.time,
       CASE WHEN earlier.time = grid.time THEN earlier.value
            WHEN later.time - earlier.time <= 21600
            THEN earlier.value
                 + (later.value - earlier.value) * (grid.time - earlier.time) / (later.time - earlier.time)
       END AS temperature_c,
       CASE WHEN earlier.time = grid.time THEN 'read'
            WHEN later.time - earlier.time <= 21600 THEN 'interpolated' ELSE 'gap' END AS origin
FROM grid
ASOF JOIN readings AS earlier ON grid.location_id = earlier.location_id AND grid.time >= earlier.time
ASOF JOIN readings AS later ON grid.location_id = later.location_id AND grid.time <= later.time
