-- The newest version of every hour.
SELECT * FROM ({{clean_readings}})
QUALIFY row_number() OVER (PARTITION BY location_id, time ORDER BY fetched_at DESC, fetch_id DESC) = 1
