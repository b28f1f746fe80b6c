WITH touched AS (
    SELECT location_id, date FROM ({{clean_readings}}) WHERE fetched_at >= TIMESTAMP '2024-12-20'
    UNION
    SELECT location_id, date FROM ({{clean_sun}}) WHERE fetched_at >= TIMESTAMP '2024-12-20'
), batch AS (
    SELECT * REPLACE (sunrise_iso::TIMESTAMP AS sunrise_iso, sunset_iso::TIMESTAMP AS sunset_iso)
    FROM ({{daily_summary}}) SEMI JOIN touched USING (location_id, date)
)
SELECT location_id, date, CASE WHEN stored.date IS NULL THEN 'inserted' ELSE 'replaced' END AS action,
       batch.* EXCLUDE (location_id, date)
FROM batch LEFT JOIN stored_weather AS stored USING (location_id, date)
UNION ALL BY NAME
SELECT *, 'kept' AS action FROM ({{stored_days}}) ANTI JOIN batch USING (location_id, date)
