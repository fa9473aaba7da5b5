SELECT symbol, interval_code, datetime, timezone(tz, timezone('UTC', datetime)) AS local_datetime,
       date_diff('minute', datetime, local_datetime)::INT AS utc_offset_minutes,
       open, high, low, close, volume
FROM latest_bars LEFT JOIN exchanges USING (exchange)
