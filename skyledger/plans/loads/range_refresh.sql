SELECT * EXCLUDE (response_id) FROM ({{refreshed_days}})
