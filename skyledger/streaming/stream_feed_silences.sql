SELECT location_id, fetched_at AS silent_from,
       lead(fetched_at) OVER (PARTITION BY location_id ORDER BY fetched_at) AS resumed_at,
       (epoch_us(coalesce(resumed_at, max(fetched_at) OVER ())) - epoch_us(fetched_at)) / 3.6e9 AS silent_hours
FROM (SELECT DISTINCT location_id, fetched_at FROM ({{clean_sun}}))
QUALIFY silent_hours > 180
