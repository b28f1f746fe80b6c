SELECT location_id, date, fetch_id,
       CASE WHEN coalesce(sunrise, sunset) IS NULL AND daylight_duration = 0 THEN 'polar_night'
            WHEN coalesce(sunrise, sunset) IS NULL AND daylight_duration = 86400 THEN 'polar_day'
            WHEN sunset - sunrise IS NULL THEN 'missing_bound'
            WHEN sunset <= sunrise THEN 'not_ordered'
            WHEN daylight_duration IS NULL THEN 'missing_duration'
            WHEN abs(sunset - sunrise - daylight_duration) > 600 THEN 'duration_mismatch'
       END AS issue,
       sunset - sunrise AS span_seconds, daylight_duration / 3600 AS daylight_hours
FROM ({{current_sun}})
WHERE issue IS NOT NULL
