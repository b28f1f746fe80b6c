SELECT response_id, request_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN len(hour_times)::INT END AS hour_count,
       CASE WHEN reason IS NULL THEN len(day_times)::INT END AS day_count
FROM ({{checked_responses}})
