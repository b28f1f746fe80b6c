SELECT location_id, max(time) AS latest_time, {{last_values}}
FROM (SELECT *, (time, fetched_at, fetch_id) AS recency FROM ({{clean_readings}}) WHERE lead_seconds <= 0)
GROUP BY ALL
