-- Each response once, with its body as content if that is a JSON object.
SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END AS content
FROM (SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at) FROM forecast_responses)
