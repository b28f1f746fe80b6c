SELECT location_id, date, count(*) AS hours, {{day_statistics}} FROM ({{current_hours}}) GROUP BY ALL
