SELECT symbol, interval_code, date_trunc(coalesce(unit, 'day'), trade_date)::DATE AS period_start,
       coalesce(time_bucket(to_minutes(width), bar_time, reg_open), min(reg_open)) AS datetime,
       first(open ORDER BY bar_time) AS open, max(high) AS high,
       min(low) AS low, last(close ORDER BY bar_time) AS close,
       sum(if(isfinite(volume), volume, 0)) AS volume, count(*) AS bar_count
FROM rollup_parts JOIN intervals ON width > 60 OR unit IS NOT NULL
WHERE saved_code = '1H'
GROUP BY symbol, interval_code, period_start, time_bucket(to_minutes(width), bar_time, reg_open)
