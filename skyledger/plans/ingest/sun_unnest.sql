WITH runs AS ({{runs}})
SELECT response_id, location_id, make_timestamp(time * 1000000)::DATE AS date,
       make_timestamp((time + utc_offset_seconds) * 1000000)::DATE AS local_date,
       sunrise_iso, sunset_iso, daylight_hours
FROM (SELECT *, {{sun_values}} FROM ({{days_of_runs}}))
