WITH runs AS ({{runs}})
SELECT response_id, location_id, time, make_timestamp(time * 1000000)::DATE AS date,
       * EXCLUDE (response_id, location_id, time)
FROM ({{hours_of_runs}})
