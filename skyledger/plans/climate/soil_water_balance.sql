WITH RECURSIVE days AS MATERIALIZED (
    SELECT location_id, date, row_number() OVER (PARTITION BY location_id ORDER BY date) AS step,
           sum((greatest(rain, 0) + greatest(showers, 0)) * 25.4) AS inflow_mm,
           sum(greatest(evapotranspiration, 0) * 25.4) AS demand_mm
    FROM ({{current_hours}})
    GROUP BY location_id, date
), balance AS (
    SELECT DISTINCT location_id, 0::BIGINT AS step, 25::DOUBLE AS unbounded FROM days
    UNION ALL
    SELECT days.location_id, days.step, least(greatest(unbounded, 0), 50) + inflow_mm - demand_mm
    FROM balance JOIN days ON days.location_id = balance.location_id AND days.step = balance.step + 1
)
SELECT location_id, date, inflow_mm, demand_mm, least(greatest(unbounded, 0), 50) AS store_mm,
       greatest(unbounded - 50, 0) AS runoff_mm, greatest(-unbounded, 0) AS shortfall_mm
FROM days JOIN balance USING (location_id, step)
