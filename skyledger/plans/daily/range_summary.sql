SELECT * EXCLUDE (fetched_at, save_choice, csv_name) FROM ({{run_days}})
