-- The stored days after a refresh, each with the response that it came from.
WITH batch AS ({{newest_run_days}})
SELECT * FROM batch
UNION ALL BY NAME
SELECT * FROM ({{stored_days}}) ANTI JOIN batch USING (location_id, date)
