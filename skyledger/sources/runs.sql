-- The accepted responses to accepted requests.
SELECT response_id, request_id, location_id, fetched_at, start_day, end_day, save_choice, csv_name,
       try_cast(json_extract(content, '$.hourly') AS MAP(VARCHAR, JSON)) AS hourly,
       try_cast(json_extract(content, '$.daily') AS MAP(VARCHAR, JSON)) AS daily,
       try_cast(json_extract(content, '$.utc_offset_seconds') AS INT) AS utc_offset_seconds
FROM ({{checked_responses}}) AS response JOIN ({{checked_requests}}) AS request USING (request_id)
WHERE response.reason IS NULL AND request.reason IS NULL
