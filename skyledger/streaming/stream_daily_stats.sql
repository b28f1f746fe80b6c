SELECT * FROM ({{daily_stats}})
