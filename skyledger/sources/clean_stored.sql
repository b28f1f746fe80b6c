-- The numbers of the stored days with NaN as NULL.
SELECT location_id, date,
       CASE WHEN COLUMNS(* EXCLUDE (location_id, date, sunrise_iso, sunset_iso)) {{is_a_number}}
            THEN COLUMNS(* EXCLUDE (location_id, date, sunrise_iso, sunset_iso)) END
FROM stored_weather
