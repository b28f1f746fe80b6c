SELECT request_id, location_id, start_day, end_day, reason IS NULL AS accepted, reason FROM ({{checked_requests}})
