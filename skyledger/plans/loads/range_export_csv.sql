SELECT * EXCLUDE (fetched_at, save_choice, csv_name, response_id)
FROM ({{run_days}})
WHERE response_id IN (SELECT arg_max(response_id, (fetched_at, response_id)) FROM ({{runs}}) GROUP BY request_id)
