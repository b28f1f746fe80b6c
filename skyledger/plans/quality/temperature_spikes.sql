SELECT location_id, time, temperature_2m AS temperature_f, median(temperature_2m) OVER around AS median_f,
       temperature_f - median_f AS deviation_f, (count(*) OVER around)::INT AS readings
FROM ({{current_hours}})
WHERE temperature_2m IS NOT NULL
WINDOW around AS (PARTITION BY location_id ORDER BY time RANGE BETWEEN 10800 PRECEDING AND 10800 FOLLOWING)
QUALIFY readings >= 4 AND round(abs(deviation_f), 2) > 10
