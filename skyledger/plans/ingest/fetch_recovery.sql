WITH recorded AS (
    SELECT request_id, response_id, reason, body,
           row_number() OVER (PARTITION BY request_id ORDER BY fetched_at, response_id) AS attempt
    FROM ({{checked_responses}})
),
received AS (
    SELECT * FROM recorded
    QUALIFY attempt <= least(5, min(attempt) FILTER (reason IS NULL) OVER (PARTITION BY request_id))
),
last_answers AS (
    SELECT *, count(*) FILTER (reason <> 'http_error') OVER (PARTITION BY request_id) AS broken
    FROM received
    QUALIFY attempt = max(attempt) OVER (PARTITION BY request_id)
)
SELECT request_id, location_id, coalesce(attempt, 0)::INT AS attempts, coalesce(broken, 0)::INT AS broken_bodies,
       CASE WHEN attempt IS NULL THEN 'unanswered' WHEN answer.reason IS NULL THEN 'usable' ELSE 'failed' END
           AS outcome,
       response_id, answer.reason, CASE WHEN answer.reason IS NULL THEN sha256(body) END AS body_sha256
FROM ({{checked_requests}}) AS request LEFT JOIN last_answers AS answer USING (request_id)
WHERE request.reason IS NULL
