-- The daily arrays of a relation named runs, as rows.
SELECT response_id, location_id, utc_offset_seconds,
       unnest(daily['time']::BIGINT[]) AS time,
       unnest(daily['sunrise']::BIGINT[]) AS sunrise,
       unnest(daily['sunset']::BIGINT[]) AS sunset,
       unnest(daily['daylight_duration']::DOUBLE[]) AS daylight_duration
FROM runs
