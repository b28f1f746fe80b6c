WITH responses AS (SELECT response_id, date_trunc('month', fetched_at)::DATE AS month FROM ({{parsed_responses}})),
loaded AS (SELECT DISTINCT date_trunc('month', fetched_at)::DATE AS month, location_id, date FROM ({{run_days}})),
changes AS (
    SELECT month, month = min(month) OVER (PARTITION BY location_id, date) AND stored.date IS NULL AS is_new
    FROM loaded LEFT JOIN stored_weather AS stored USING (location_id, date)
), batches AS (
    SELECT month AS batch_month, count(*) AS responses, count(runs.response_id) AS runs
    FROM responses LEFT JOIN ({{runs}}) AS runs USING (response_id)
    GROUP BY month
)
SELECT *,
       (SELECT count(*) FROM changes WHERE month = batch_month AND is_new) AS rows_inserted,
       (SELECT count(*) FROM changes WHERE month = batch_month AND NOT is_new) AS rows_replaced,
       (SELECT count(*) FROM changes WHERE month <= batch_month AND is_new)
           + (SELECT count(*) FROM stored_weather) AS table_rows
FROM batches
