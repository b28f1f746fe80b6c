WITH horizons AS (SELECT unnest([6, 24, 72]) AS horizon_hours),
forecasts AS (
    SELECT * FROM ({{clean_readings}}) JOIN horizons ON lead_seconds >= horizon_hours * 3600
    QUALIFY row_number() OVER (PARTITION BY horizon_hours, location_id, time
                               ORDER BY fetched_at DESC, fetch_id DESC) = 1
), pairs AS (
    SELECT horizon_hours, forecasts.rain > 0 OR forecasts.showers > 0 AS expected,
           outcome.rain > 0 OR outcome.showers > 0 AS occurred
    FROM forecasts JOIN ({{current_hours}}) AS outcome USING (location_id, time)
    WHERE outcome.lead_seconds <= 0 AND forecasts.rain + forecasts.showers + outcome.rain + outcome.showers IS NOT NULL
)
SELECT horizon_hours, count(*) FILTER (expected AND occurred) AS hits,
       count(*) FILTER (NOT expected AND occurred) AS misses,
       count(*) FILTER (expected AND NOT occurred) AS false_alarms,
       count(*) FILTER (NOT expected AND NOT occurred) AS correct_dry,
       hits / nullif(hits + misses, 0) AS detection_rate,
       false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio
FROM horizons LEFT JOIN pairs USING (horizon_hours)
GROUP BY horizon_hours
