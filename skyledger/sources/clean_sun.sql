-- Every delivered sun row with NaN as NULL and its date on both day bases.
SELECT location_id, time, fetch_id, sunrise, sunset,
       make_timestamp(epoch_us(fetched_at)) AS fetched_at,
       make_timestamp(time * 1000000)::DATE AS date,
       make_timestamp((time + coalesce(utc_offset_seconds, 0)) * 1000000)::DATE AS local_date,
       CASE WHEN daylight_duration {{is_a_number}} THEN daylight_duration END AS daylight_duration
FROM daily_sun
