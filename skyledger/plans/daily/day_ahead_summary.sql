WITH hours AS (
    SELECT location_id AS series, * FROM ({{clean_readings}})
    WHERE fetched_at < date
    QUALIFY row_number() OVER (PARTITION BY location_id, time ORDER BY fetched_at DESC, fetch_id DESC) = 1
), sun AS (
    SELECT location_id AS series, * FROM ({{clean_sun}})
    WHERE fetched_at < date
    QUALIFY row_number() OVER (PARTITION BY location_id, date ORDER BY fetched_at DESC, fetch_id DESC, time DESC) = 1
)
SELECT series AS location_id, * EXCLUDE (series)
FROM (SELECT series, date, count(*) AS hours, max(fetched_at) AS known_at FROM hours GROUP BY ALL)
JOIN ({{summary_of_days}}) USING (series, date)
