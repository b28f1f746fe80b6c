WITH runs AS ({{runs}}),
hours AS (
    SELECT response_id AS series, make_timestamp((time + coalesce(utc_offset_seconds, 0)) * 1000000)::DATE AS date, *
    FROM ({{hours_of_runs}})
), sun AS (
    SELECT response_id AS series, make_timestamp((time + coalesce(utc_offset_seconds, 0)) * 1000000)::DATE AS date, *
    FROM ({{days_of_runs}})
)
SELECT response_id, request_id, location_id, summary.* EXCLUDE (series)
FROM ({{summary_of_days}}) AS summary JOIN runs ON series = response_id
WHERE date BETWEEN start_day AND end_day
