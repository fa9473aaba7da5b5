SELECT symbol, trade_date,
       CASE WHEN ts < reg_open THEN 'pre' WHEN ts >= reg_close THEN 'post'
            ELSE 'regular' END AS phase,
       count(*) AS tick_count, sum(coalesce(size, 0)) AS volume,
       sum(price * size) FILTER (isfinite(size) AND size > 0)
           / sum(size) FILTER (isfinite(size) AND size > 0) AS vwap
FROM trades
GROUP BY ALL
