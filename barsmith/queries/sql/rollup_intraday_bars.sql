SELECT symbol, interval_code,
       coalesce(time_bucket(to_minutes(width), bar_time, reg_open), reg_open) AS datetime,
       first(open ORDER BY bar_time) AS open, max(high) AS high,
       min(low) AS low, last(close ORDER BY bar_time) AS close,
       sum(if(isfinite(volume), volume, 0)) AS volume, count(*) AS bar_count
FROM rollup_parts JOIN intervals ON width >= 15 OR unit = 'day'
WHERE saved_code = '5'
GROUP BY ALL
