SELECT symbol, interval_code, date_trunc(unit, trade_date)::DATE AS period_start,
       min(reg_open) AS datetime,
       first(price / factor ORDER BY ts, seq) AS open, max(price / factor) AS high,
       min(price / factor) AS low, last(price / factor ORDER BY ts, seq) AS close,
       sum(coalesce(size * factor, 0)) AS volume
FROM trades JOIN intervals ON unit IS NOT NULL
WHERE regular
GROUP BY ALL
