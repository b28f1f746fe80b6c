WITH runs AS ({{runs}}),
delivered AS (
    SELECT response_id, make_timestamp(time * 1000000)::DATE AS date FROM ({{hours_of_runs}})
    INTERSECT
    SELECT response_id, make_timestamp(time * 1000000)::DATE FROM ({{days_of_runs}})
), counted AS (
    SELECT request_id, location_id,
           (SELECT count(DISTINCT response_id) FROM forecast_responses WHERE request_id = request.request_id) AS calls,
           (SELECT count(*) FROM runs WHERE request_id = request.request_id) AS runs,
           (end_day - start_day + 1)::INT AS days_requested,
           (SELECT count(DISTINCT date)::INT FROM delivered JOIN runs USING (response_id)
            WHERE request_id = request.request_id AND date BETWEEN start_day AND end_day) AS days_delivered,
           (SELECT floor(epoch(min(fetched_at)))::BIGINT FROM runs WHERE request_id = request.request_id)
               - floor(epoch(submitted_at))::BIGINT AS wait_seconds
    FROM ({{checked_requests}}) AS request
    WHERE reason IS NULL
)
SELECT * EXCLUDE (wait_seconds),
       CASE WHEN calls = 0 THEN 'unanswered' WHEN runs = 0 THEN 'failed'
            WHEN days_delivered = days_requested THEN 'complete' ELSE 'partial' END AS status,
       wait_seconds
FROM counted
