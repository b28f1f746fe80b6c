WITH nodes AS (
    SELECT node_row, node_col, node_row / 2 AS latitude, node_col / 2 AS longitude
    FROM (SELECT range::INT AS node_row, unnest(range(-360, 360))::INT AS node_col FROM range(-180, 181))
), reached AS (
    SELECT location_id, node_row, node_col, {{great_circle_km}} AS distance, 1 / pow(greatest(distance, 1), 2) AS weight
    FROM locations AS here JOIN nodes AS there ON there.latitude BETWEEN here.latitude - 1 AND here.latitude + 1
    WHERE here.latitude BETWEEN -90 AND 90 AND here.longitude BETWEEN -180 AND 180
)
SELECT node_row, node_col, date, count(*) AS locations,
       sum(weight * avg_temperature_2m_24h) / sum(weight) FILTER (avg_temperature_2m_24h IS NOT NULL) AS temperature_c,
       sum(weight * total_rain_24h) / sum(weight) FILTER (total_rain_24h IS NOT NULL) AS rain_mm
FROM ({{clean_stored}}) JOIN reached USING (location_id)
WHERE distance <= 50
GROUP BY ALL
