WITH stored AS ({{clean_stored}}),
fresh AS (SELECT * EXCLUDE (sunrise_iso, sunset_iso) FROM ({{daily_summary}})),
names AS (
    SELECT column_name
    FROM (SELECT max(COLUMNS(* EXCLUDE (location_id, date))) FROM stored)
    UNPIVOT INCLUDE NULLS (largest FOR column_name IN (COLUMNS(*)))
), cells AS (
    SELECT *, abs(new_value - old_value) AS change
    FROM (FROM stored UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE (location_id, date)))))
    JOIN (FROM fresh UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (location_id, date)))))
    USING (location_id, date, column_name)
)
SELECT column_name,
       count(old_value) FILTER (new_value IS NULL) AS erased,
       count(new_value) FILTER (old_value IS NULL) AS filled,
       count(date) FILTER (change > 0.000001) AS changed,
       count(date) FILTER (change <= 0.000001 OR coalesce(old_value, new_value) IS NULL) AS unchanged,
       avg(change) AS mean_abs_change, max(change) AS max_abs_change
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
