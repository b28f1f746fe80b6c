WITH hours AS (SELECT location_id AS series, * FROM ({{current_hours}})),
sun AS (SELECT location_id AS series, * FROM ({{current_sun}}))
SELECT series AS location_id, * EXCLUDE (series) FROM ({{summary_of_days}})
