-- Each location and date as its newest run has it, with sun times as instants.
SELECT location_id, date, response_id,
       * EXCLUDE (location_id, date, response_id, request_id, fetched_at, save_choice, csv_name)
         REPLACE (sunrise_iso::TIMESTAMP AS sunrise_iso, sunset_iso::TIMESTAMP AS sunset_iso)
FROM ({{run_days}})
QUALIFY row_number() OVER (PARTITION BY location_id, date ORDER BY fetched_at DESC, response_id DESC) = 1
