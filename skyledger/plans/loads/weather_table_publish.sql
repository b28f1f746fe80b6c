WITH days AS (
    SELECT location_id, date, response_id IS NOT NULL AS loaded, sunrise_iso, sunset_iso,
           CASE WHEN COLUMNS(* EXCLUDE (location_id, date, response_id, sunrise_iso, sunset_iso)) {{is_a_number}}
                THEN COLUMNS(* EXCLUDE (location_id, date, response_id, sunrise_iso, sunset_iso)) END
    FROM ({{refreshed_days}})
),
before AS (SELECT date_trunc('month', date) AS month, count(*) AS rows_before FROM stored_weather GROUP BY 1)
SELECT date_trunc('month', date)::DATE AS month_start, coalesce(max(rows_before), 0) AS rows_before,
       count(*) AS row_count, count(DISTINCT location_id) AS locations,
       sum(len(string_split(to_json(days)::VARCHAR, ':null')) - 1)::BIGINT AS null_values,
       avg(avg_temperature_2m_24h) AS avg_temperature_c, bool_or(loaded) AS republished
FROM days LEFT JOIN before ON month = date_trunc('month', date)
GROUP BY 1
