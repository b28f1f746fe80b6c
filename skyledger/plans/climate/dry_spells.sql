WITH days AS (SELECT *, max(date) OVER (PARTITION BY location_id) AS latest FROM ({{clean_stored}}))
SELECT location_id, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days,
       avg(avg_temperature_2m_24h) AS avg_temperature_c, bool_or(date = latest) AS ongoing
FROM (
    SELECT *, date - (row_number() OVER (PARTITION BY location_id ORDER BY date))::INT AS anchor
    FROM days WHERE total_rain_24h < 1 AND total_showers_24h < 1 AND total_snowfall_24h < 1
)
GROUP BY location_id, anchor
HAVING count(*) >= 5
