SELECT symbol, datetime, close, close / lag(close) OVER series AS growth,
       if(count(*) OVER recent = 20, avg(close) OVER recent, NULL) AS mean_20,
       if(count(*) OVER recent = 20, stddev_samp(close) OVER recent, NULL) AS stddev_20,
       if(count(*) OVER recent = 20, min(close) OVER recent, NULL) AS min_20,
       if(count(*) OVER recent = 20, max(close) OVER recent, NULL) AS max_20
FROM adjusted_closes
WINDOW series AS (PARTITION BY symbol ORDER BY datetime),
       recent AS (PARTITION BY symbol ORDER BY datetime ROWS 19 PRECEDING)
