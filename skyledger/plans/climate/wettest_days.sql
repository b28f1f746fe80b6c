SELECT district, year(date)::INT AS year,
       (row_number() OVER (PARTITION BY district, year(date) ORDER BY round(water_mm, 4) DESC, date, location_id))::INT
           AS day_rank,
       location_id, location_name, date, water_mm
FROM (SELECT *, coalesce(total_rain_24h, 0) + coalesce(total_showers_24h, 0) AS water_mm FROM ({{clean_stored}}))
JOIN locations USING (location_id)
WHERE district IS NOT NULL AND water_mm > 0
QUALIFY day_rank <= 5
