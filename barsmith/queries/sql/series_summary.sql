SELECT symbol, count(*) AS bar_count, min(datetime) AS first_datetime,
       max(datetime) AS last_datetime,
       arg_max(close, datetime) / arg_min(close, datetime) AS growth,
       stddev_samp(ln(close / previous)) AS volatility, min(close / peak) AS trough_ratio
FROM (
    SELECT *, lag(close) OVER series AS previous, max(close) OVER series AS peak
    FROM adjusted_closes WINDOW series AS (PARTITION BY symbol ORDER BY datetime)
)
GROUP BY symbol
