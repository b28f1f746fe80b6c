SELECT location_id, date, daylight_readings, COLUMNS('(.*)_24h') AS '\1_daylight'
FROM (
    SELECT location_id, date, count(*) AS daylight_readings, {{day_statistics}}
    FROM ({{current_hours}}) AS hours JOIN ({{current_sun}}) USING (location_id, date)
    WHERE hours.time BETWEEN sunrise AND sunset
    GROUP BY ALL
)
