SELECT CASE WHEN grouping(home) = 0 THEN 'district' ELSE 'all' END AS scope, coalesce(home, '') AS district,
       coalesce(month, year, 'all') AS period, count(*) AS days, count(DISTINCT location_id) AS locations,
       avg(avg_temperature_2m_24h) AS avg_temperature_c, avg(avg_temperature_2m_daylight) AS avg_daylight_temperature_c,
       coalesce(sum(total_rain_24h), 0) AS rain_mm, coalesce(sum(total_showers_24h), 0) AS showers_mm,
       coalesce(sum(total_snowfall_24h), 0) AS snowfall_mm
FROM (
    SELECT stored.*, coalesce(district, '') AS home, strftime(date, '%Y') AS year, strftime(date, '%Y-%m') AS month
    FROM ({{clean_stored}}) AS stored LEFT JOIN locations USING (location_id)
)
GROUP BY ROLLUP (home), ROLLUP (year, month)
HAVING count(*) > 0
