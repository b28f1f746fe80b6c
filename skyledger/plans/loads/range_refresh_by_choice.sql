WITH days AS ({{run_days}})
SELECT * EXCLUDE (fetched_at, save_choice, csv_name, response_id, request_id)
FROM (
    SELECT 'csv' AS sink, coalesce(nullif(csv_name, ''), 'weather.csv') AS target, *
    FROM days WHERE save_choice IN ('1', '3')
    UNION ALL
    SELECT 'table', 'weather', * FROM days WHERE save_choice IN ('2', '3')
)
QUALIFY row_number() OVER (PARTITION BY sink, target, location_id, date ORDER BY fetched_at DESC, response_id DESC) = 1
