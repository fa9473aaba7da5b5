SELECT symbol, interval_code, time_bucket(to_minutes(width), ts, reg_open) AS datetime,
       first(price ORDER BY ts, seq) AS open, max(price) AS high,
       min(price) AS low, last(price ORDER BY ts, seq) AS close,
       sum(coalesce(size, 0)) AS volume, count(*) AS tick_count
FROM trades JOIN intervals ON width IS NOT NULL
WHERE regular
GROUP BY ALL
