WITH lacking AS (
    SELECT location_id, DATE '2024-01-01' + unnest(range(366))::INT AS date FROM locations
    EXCEPT
    SELECT location_id, date FROM stored_weather
)
SELECT location_id, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days,
       min(date) - 1 AS load_start, max(date) + 1 AS load_end, latitude, longitude
FROM (SELECT *, date - (row_number() OVER (PARTITION BY location_id ORDER BY date))::INT AS anchor FROM lacking)
JOIN locations USING (location_id)
GROUP BY location_id, anchor, latitude, longitude
