WITH judged AS (
    SELECT hours.location_id,
           coalesce(hours.time BETWEEN by_utc.sunrise AND by_utc.sunset, false) AS on_utc,
           coalesce(hours.time BETWEEN by_local.sunrise AND by_local.sunset, false) AS on_local
    FROM ({{current_hours}}) AS hours
    LEFT JOIN ({{current_sun}}) AS by_utc ON by_utc.location_id = hours.location_id AND by_utc.date = hours.date
    LEFT JOIN ({{current_local_sun}}) AS by_local
      ON by_local.location_id = hours.location_id
     AND by_local.date = make_timestamp((hours.time + coalesce(utc_offset_seconds, 0)) * 1000000)::DATE
)
SELECT location_id, count(*) AS hours, count(*) FILTER (on_utc) AS lit_utc, count(*) FILTER (on_local) AS lit_local,
       count(*) FILTER (on_local AND NOT on_utc) AS lost_hours, lost_hours / nullif(lit_local, 0) AS lost_share
FROM judged
GROUP BY location_id
