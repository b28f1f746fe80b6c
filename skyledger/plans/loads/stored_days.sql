-- The stored days with their sun times as UTC wall clock.
SELECT * REPLACE (make_timestamp(epoch_us(sunrise_iso)) AS sunrise_iso,
                  make_timestamp(epoch_us(sunset_iso)) AS sunset_iso)
FROM stored_weather
