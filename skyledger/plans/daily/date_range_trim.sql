SELECT * FROM ({{daily_summary}}) AS summary
WHERE EXISTS (
    FROM ({{checked_requests}})
    WHERE reason IS NULL AND location_id = summary.location_id AND summary.date BETWEEN start_day AND end_day
)
