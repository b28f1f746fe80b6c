WITH hours AS (
    SELECT location_id AS series,
           * REPLACE (make_timestamp((time + coalesce(utc_offset_seconds, 0)) * 1000000)::DATE AS date)
    FROM ({{current_hours}})
), sun AS (SELECT location_id AS series, * FROM ({{current_local_sun}}))
SELECT series AS location_id, * EXCLUDE (series) FROM ({{summary_of_days}})
