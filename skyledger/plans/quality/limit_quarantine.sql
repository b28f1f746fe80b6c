WITH cells AS (
    FROM (SELECT * EXCLUDE (fetched_at, date, lead_seconds, utc_offset_seconds)
                   REPLACE (weather_code::DOUBLE AS weather_code)
          FROM ({{current_hours}}))
    UNPIVOT (raw_value FOR variable_name IN (COLUMNS(* EXCLUDE (location_id, time, fetch_id))))
)
SELECT location_id, time, variable_name, fetch_id, raw_value,
       CASE WHEN raw_value < min_valid THEN 'low' ELSE 'high' END AS side,
       CASE WHEN raw_value < min_valid THEN min_valid ELSE max_valid END AS limit_value
FROM cells JOIN variable_limits USING (variable_name)
WHERE raw_value < min_valid OR raw_value > max_valid
