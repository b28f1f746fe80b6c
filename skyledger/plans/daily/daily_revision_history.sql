WITH versions AS (
    SELECT location_id, date, fetch_id, max(fetched_at) AS valid_from,
           avg((temperature_2m - 32) * 5 / 9) AS avg_temperature_c, coalesce(sum(rain * 25.4), 0) AS rain_mm
    FROM (SELECT DISTINCT * FROM ({{clean_readings}}))
    GROUP BY ALL
    HAVING count(*) >= 24
)
SELECT location_id, date, (row_number() OVER history)::INT AS version_no, fetch_id, valid_from,
       lead(valid_from) OVER history AS valid_to, avg_temperature_c, rain_mm,
       avg_temperature_c - lag(avg_temperature_c) OVER history AS temperature_change
FROM versions
WINDOW history AS (PARTITION BY location_id, date ORDER BY valid_from, fetch_id)
