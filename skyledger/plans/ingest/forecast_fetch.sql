WITH answers AS (
    SELECT * FROM forecast_responses
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at, response_id) = 1
)
SELECT request_id, location_id, start_day - 1 AS load_start, end_day + 1 AS load_end, http_status,
       CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status >= 400 THEN 'http_error' ELSE 'landed' END
           AS outcome,
       CASE WHEN http_status < 400 THEN strlen(body) END AS body_bytes,
       CASE WHEN http_status < 400 THEN sha256(body) END AS body_sha256
FROM ({{checked_requests}}) LEFT JOIN answers USING (request_id)
WHERE reason IS NULL
