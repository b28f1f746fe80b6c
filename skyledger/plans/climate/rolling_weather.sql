WITH days AS (
    SELECT location_id, date, avg_temperature_2m_24h AS degrees, total_rain_24h AS rain FROM ({{clean_stored}})
)
SELECT location_id, date,
       avg(degrees) OVER one_week AS temperature_7d, avg(degrees) OVER one_month AS temperature_30d,
       coalesce(sum(rain) OVER one_week, 0) AS rain_7d, coalesce(sum(rain) OVER one_month, 0) AS rain_30d,
       count(*) OVER one_month AS days_30d,
       degrees - (SELECT degrees FROM days
                  WHERE location_id = today.location_id AND date = today.date - 1) AS change_1d,
       degrees - (SELECT degrees FROM days
                  WHERE location_id = today.location_id AND date = (today.date - INTERVAL 1 YEAR)::DATE) AS change_1y
FROM days AS today
WINDOW one_week AS (PARTITION BY location_id ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING),
       one_month AS (PARTITION BY location_id ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING)
