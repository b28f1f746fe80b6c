-- Every delivered hourly row with NaN as NULL, its UTC date and its time of fetching as UTC wall clock.
SELECT location_id, time, fetch_id, utc_offset_seconds,
       make_timestamp(epoch_us(fetched_at)) AS fetched_at,
       make_timestamp(time * 1000000)::DATE AS date,
       time - epoch_us(fetched_at) / 1e6 AS lead_seconds,
       CASE WHEN COLUMNS(* EXCLUDE (location_id, time, fetch_id, fetched_at, utc_offset_seconds)) {{is_a_number}}
            THEN COLUMNS(* EXCLUDE (location_id, time, fetch_id, fetched_at, utc_offset_seconds)) END
FROM hourly_readings
