-- The newest sun row of every location and UTC date.
SELECT * FROM ({{clean_sun}})
QUALIFY row_number() OVER (PARTITION BY location_id, date ORDER BY fetched_at DESC, fetch_id DESC, time DESC) = 1
