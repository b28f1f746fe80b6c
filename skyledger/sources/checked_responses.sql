-- Each response once, with the reason for its rejection.
WITH arrays AS (
    SELECT *,
           CASE series
               WHEN 'daily' THEN name IN ('time', 'sunrise', 'sunset', 'daylight_duration')
               ELSE name IN ('time', 'temperature_2m', 'relative_humidity_2m', 'dew_point_2m', 'apparent_temperature',
                             'temperature_80m', 'temperature_120m', 'wind_speed_10m', 'wind_speed_80m', 'visibility',
                             'soil_temperature_0cm', 'soil_temperature_6cm', 'rain', 'showers', 'snowfall')
           END AS required
    FROM ({{body_arrays}})
), shapes AS (
    SELECT response_id, count(*) FILTER (required) AS required_arrays, sum(strays) FILTER (required) AS strays,
           count(DISTINCT (series, len(items))) AS lengths
    FROM arrays
    GROUP BY response_id
), timed AS (
    SELECT *, try_cast(json_extract(content, '$.hourly.time') AS DOUBLE[]) AS hour_times,
           try_cast(json_extract(content, '$.daily.time') AS DOUBLE[]) AS day_times
    FROM ({{parsed_responses}})
)
SELECT timed.*,
       CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
            WHEN content IS NULL THEN 'not_json'
            WHEN json_type(content, '$.hourly') IS DISTINCT FROM 'OBJECT'
              OR json_type(content, '$.daily') IS DISTINCT FROM 'OBJECT' THEN 'missing_series'
            WHEN coalesce(required_arrays, 0) < 19 THEN 'missing_variable'
            WHEN lengths > 2 THEN 'unequal_lengths'
            WHEN strays > 0 THEN 'bad_value'
            WHEN list_unique(hour_times) < len(hour_times)
              OR list_unique(list_transform(day_times, lambda t: floor(t / 86400))) < len(day_times) THEN 'bad_key'
       END AS reason
FROM timed LEFT JOIN shapes USING (response_id)
