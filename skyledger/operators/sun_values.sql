-- A day's published sun times.
daylight_duration / 3600 AS daylight_hours,
strftime(make_timestamp(sunrise * 1000000), '%Y-%m-%dT%H:%M:%SZ') AS sunrise_iso,
strftime(make_timestamp(sunset * 1000000), '%Y-%m-%dT%H:%M:%SZ') AS sunset_iso
