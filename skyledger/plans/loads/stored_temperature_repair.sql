WITH low AS (
    SELECT location_id, date,
           if(round(abs(temperature_c * 9 / 5 + 32 - neighbour_median), 3) <= 5, 'repaired', 'unexplained') AS action
    FROM ({{neighbour_temperature_check}}) WHERE round(difference, 3) < -5
),
days AS (
    SELECT location_id, date, coalesce(action, 'kept') AS action, numbers.* EXCLUDE (location_id, date),
           sunrise_iso, sunset_iso
    FROM ({{clean_stored}}) AS numbers
    JOIN ({{stored_days}}) USING (location_id, date)
    LEFT JOIN low USING (location_id, date)
)
SELECT * FROM days WHERE action <> 'repaired'
UNION ALL BY NAME
SELECT COLUMNS(lambda name: NOT regexp_matches(name, 'temperature|dew_point')),
       COLUMNS('temperature|dew_point') * 9 / 5 + 32
FROM days WHERE action = 'repaired'
