-- The summary of relations named hours and sun, keyed by series and date. Its parts are computed
-- apart and joined, as a check on the job's single aggregation.
SELECT *
FROM (SELECT series, date, {{day_statistics}} FROM hours GROUP BY ALL)
LEFT JOIN (
    SELECT series, date, COLUMNS('(.*)_24h') AS '\1_daylight'
    FROM (
        SELECT series, date, {{day_statistics}}
        FROM hours JOIN sun USING (series, date)
        WHERE hours.time BETWEEN sunrise AND sunset
        GROUP BY ALL
    )
) USING (series, date)
JOIN (
    SELECT series, date, {{last_values}} FROM (SELECT *, time AS recency FROM hours) GROUP BY ALL
) USING (series, date)
JOIN (SELECT series, date, {{sun_values}} FROM sun) USING (series, date)
