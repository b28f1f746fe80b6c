-- The hourly arrays of a relation named runs, as rows.
SELECT response_id, location_id, unnest(hourly['time']::BIGINT[]) AS time, utc_offset_seconds,
       unnest(hourly['temperature_2m']::DOUBLE[]) AS temperature_2m,
       unnest(hourly['relative_humidity_2m']::DOUBLE[]) AS relative_humidity_2m,
       unnest(hourly['dew_point_2m']::DOUBLE[]) AS dew_point_2m,
       unnest(hourly['apparent_temperature']::DOUBLE[]) AS apparent_temperature,
       unnest(hourly['temperature_80m']::DOUBLE[]) AS temperature_80m,
       unnest(hourly['temperature_120m']::DOUBLE[]) AS temperature_120m,
       unnest(hourly['wind_speed_10m']::DOUBLE[]) AS wind_speed_10m,
       unnest(hourly['wind_speed_80m']::DOUBLE[]) AS wind_speed_80m,
       unnest(try_cast(hourly['wind_direction_10m'] AS DOUBLE[])) AS wind_direction_10m,
       unnest(try_cast(hourly['wind_direction_80m'] AS DOUBLE[])) AS wind_direction_80m,
       unnest(hourly['visibility']::DOUBLE[]) AS visibility,
       unnest(try_cast(hourly['evapotranspiration'] AS DOUBLE[])) AS evapotranspiration,
       unnest(try_cast(hourly['weather_code'] AS INT[])) AS weather_code,
       unnest(hourly['soil_temperature_0cm']::DOUBLE[]) AS soil_temperature_0cm,
       unnest(hourly['soil_temperature_6cm']::DOUBLE[]) AS soil_temperature_6cm,
       unnest(hourly['rain']::DOUBLE[]) AS rain,
       unnest(hourly['showers']::DOUBLE[]) AS showers,
       unnest(hourly['snowfall']::DOUBLE[]) AS snowfall
FROM runs
