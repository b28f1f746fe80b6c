WITH days AS (
    SELECT numbers.*, sunrise_iso, sunset_iso
    FROM ({{clean_stored}}) AS numbers JOIN ({{stored_days}}) USING (location_id, date)
)
SELECT date_trunc('month', date)::DATE AS month_start, count(*) AS row_count, count(DISTINCT location_id) AS locations,
       sum(len(string_split(to_json(days)::VARCHAR, ':null')) - 1)::BIGINT AS empty_fields,
       coalesce(sum(total_rain_24h), 0) AS rain_mm,
       strftime(min(sunrise_iso), '%Y-%m-%dT%H:%M:%SZ') AS first_sunrise,
       strftime(max(sunset_iso), '%Y-%m-%dT%H:%M:%SZ') AS last_sunset
FROM days
GROUP BY 1
