SELECT location_id, date, max(time) AS last_time, {{last_values}}
FROM (SELECT *, time AS recency FROM ({{current_hours}}))
GROUP BY ALL
