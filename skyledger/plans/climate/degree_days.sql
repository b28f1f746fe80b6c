SELECT *, sum(heating) OVER so_far AS heating_ytd, sum(cooling) OVER so_far AS cooling_ytd
FROM (
    SELECT location_id, date_trunc('month', date)::DATE AS month_start, count(*) AS days,
           sum(greatest(18 - avg_temperature_2m_24h, 0)) AS heating,
           sum(greatest(avg_temperature_2m_24h - 18, 0)) AS cooling
    FROM ({{clean_stored}}) WHERE avg_temperature_2m_24h IS NOT NULL
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY location_id, year(month_start) ORDER BY month_start)
