-- The newest sun row of every location and local date.
SELECT * REPLACE (local_date AS date) FROM ({{clean_sun}})
QUALIFY row_number() OVER (PARTITION BY location_id, local_date ORDER BY fetched_at DESC, fetch_id DESC, time DESC) = 1
