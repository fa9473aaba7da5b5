SELECT symbol, interval_code, (100 * k // n)::INT AS plot_column,
       min(k) AS first_bar_no, count(*) AS bar_count,
       arg_min(close, k) AS first_close, arg_max(close, k) AS last_close,
       min(close) AS min_close, max(close) AS max_close
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, interval_code ORDER BY datetime) - 1 AS k,
           count(*) OVER (PARTITION BY symbol, interval_code) AS n
    FROM latest_bars WHERE isfinite(close)
)
GROUP BY ALL
