SELECT * FROM ({{refreshed_days}})
