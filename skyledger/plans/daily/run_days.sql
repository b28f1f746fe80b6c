-- The summary of each run's requested UTC dates, with the run's settings.
WITH runs AS ({{runs}}),
hours AS (SELECT response_id AS series, make_timestamp(time * 1000000)::DATE AS date, * FROM ({{hours_of_runs}})),
sun AS (SELECT response_id AS series, make_timestamp(time * 1000000)::DATE AS date, * FROM ({{days_of_runs}}))
SELECT fetched_at, save_choice, csv_name, response_id, request_id, location_id, summary.* EXCLUDE (series)
FROM ({{summary_of_days}}) AS summary JOIN runs ON series = response_id
WHERE date BETWEEN start_day AND end_day
