WITH accepted AS (SELECT * FROM ({{checked_requests}}) WHERE reason IS NULL),
covered AS (
    SELECT DISTINCT location_id, start_day + unnest(range(end_day - start_day + 1))::INT AS date FROM accepted
), stretches AS (
    SELECT location_id, min(date) AS range_start, max(date) AS range_end
    FROM (SELECT *, date - (row_number() OVER (PARTITION BY location_id ORDER BY date))::INT AS anchor FROM covered)
    GROUP BY location_id, anchor
)
SELECT location_id, range_start, range_end, range_start - 1 AS load_start, range_end + 1 AS load_end,
       count(*) AS requests, (sum(end_day - start_day + 3) - (range_end - range_start + 3))::BIGINT AS days_saved
FROM stretches JOIN accepted USING (location_id)
WHERE start_day BETWEEN range_start AND range_end
GROUP BY location_id, range_start, range_end
