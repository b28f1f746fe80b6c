WITH winds AS (
    SELECT location_id, unnest([10, 80]) AS height_m, unnest([wind_speed_10m, wind_speed_80m]) * 0.514444 AS speed,
           unnest([wind_direction_10m, wind_direction_80m]) AS direction
    FROM ({{current_hours}})
)
SELECT location_id, height_m,
       CASE WHEN direction < 22.5 THEN 'N' WHEN direction < 67.5 THEN 'NE' WHEN direction < 112.5 THEN 'E'
            WHEN direction < 157.5 THEN 'SE' WHEN direction < 202.5 THEN 'S' WHEN direction < 247.5 THEN 'SW'
            WHEN direction < 292.5 THEN 'W' WHEN direction < 337.5 THEN 'NW' ELSE 'N' END AS sector,
       count(*) FILTER (speed < 3) AS light, count(*) FILTER (speed >= 3 AND speed < 8) AS moderate,
       count(*) FILTER (speed >= 8) AS strong, avg(speed) AS avg_speed,
       count(*) / sum(count(*)) OVER (PARTITION BY location_id, height_m) AS share
FROM winds
WHERE speed >= 0 AND direction BETWEEN 0 AND 360
GROUP BY location_id, height_m, sector
