SELECT symbol, interval_code, date_trunc(unit, trade_date)::DATE AS period_start,
       min(bar_time) AS datetime,
       first(open ORDER BY bar_time) AS open, max(high) AS high,
       min(low) AS low, last(close ORDER BY bar_time) AS close,
       sum(if(isfinite(volume), volume, 0)) AS volume, count(*) AS bar_count
FROM rollup_parts JOIN intervals ON unit IN ('week', 'month')
WHERE saved_code = '1D' AND bar_time = reg_open
GROUP BY ALL
