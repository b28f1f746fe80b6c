SELECT window_start, count(*) AS calls, count(*) FILTER (http_status IS NULL OR http_status >= 400) AS failures,
       count(*) FILTER (http_status = 429) AS throttled, failures / calls AS failure_rate,
       avg(elapsed_ms) AS avg_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM (
    SELECT *,
           make_timestamp((floor(epoch(fetched_at) / 21600)::BIGINT - unnest(range(4))) * 21600000000)
               AS window_start
    FROM (SELECT DISTINCT * FROM forecast_responses)
)
GROUP BY window_start
