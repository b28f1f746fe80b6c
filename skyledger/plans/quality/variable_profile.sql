WITH cells AS (
    SELECT *, CASE WHEN raw {{is_a_number}} THEN raw END AS number
    FROM (SELECT fetched_at, COLUMNS(* EXCLUDE (location_id, time, fetch_id, fetched_at, utc_offset_seconds))::DOUBLE
          FROM hourly_readings)
    UNPIVOT INCLUDE NULLS (raw FOR variable_name IN (COLUMNS(* EXCLUDE (fetched_at))))
)
SELECT make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date, variable_name,
       count(*) FILTER (raw IS NULL) AS null_count, count(raw) FILTER (number IS NULL) AS nan_count,
       count(number) AS value_count, min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value,
       stddev_samp(number) AS stddev_value
FROM cells
GROUP BY ALL
