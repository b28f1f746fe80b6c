WITH days AS (
    SELECT location_id, date, month(date) AS month, avg_temperature_2m_24h AS temperature_c
    FROM ({{clean_stored}}) WHERE avg_temperature_2m_24h IS NOT NULL
), normals AS (
    SELECT location_id, month, count(*) AS peers, avg(temperature_c) AS normal_c,
           list(temperature_c ORDER BY temperature_c) AS rising
    FROM days GROUP BY ALL
)
SELECT location_id, date, temperature_c, peers, normal_c, temperature_c - normal_c AS anomaly_c,
       rising[(peers + 9) // 10] AS p10_c, rising[(9 * peers + 9) // 10] AS p90_c,
       CASE WHEN peers < 20 THEN NULL WHEN temperature_c < p10_c THEN 'cold'
            WHEN temperature_c > p90_c THEN 'warm' ELSE 'usual' END AS band
FROM days JOIN normals USING (location_id, month)
