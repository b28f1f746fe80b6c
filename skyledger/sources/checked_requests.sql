-- Every request with its parsed range and the reason for its rejection.
SELECT *,
       CASE WHEN start_day IS NULL THEN 'bad_start'
            WHEN end_day IS NULL THEN 'bad_end'
            WHEN end_day < start_day THEN 'reversed'
            WHEN temperature_unit IS DISTINCT FROM 'fahrenheit'
              OR wind_speed_unit IS DISTINCT FROM 'kn'
              OR precipitation_unit IS DISTINCT FROM 'inch' THEN 'bad_units'
            WHEN coalesce(timeformat, 'unixtime') <> 'unixtime' THEN 'bad_timeformat'
       END AS reason
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND start_date >= '0001'
                THEN try_cast(start_date AS DATE) END AS start_day,
           CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND end_date >= '0001'
                THEN try_cast(end_date AS DATE) END AS end_day
    FROM forecast_requests
)
