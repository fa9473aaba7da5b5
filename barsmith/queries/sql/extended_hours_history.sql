SELECT symbol, time_bucket(INTERVAL 60 MINUTE, ts, ext_open) AS datetime,
       first(price / factor ORDER BY ts, seq) AS open, max(price / factor) AS high,
       min(price / factor) AS low, last(price / factor ORDER BY ts, seq) AS close,
       sum(coalesce(size * factor, 0)) AS volume
FROM trades
GROUP BY symbol, datetime
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY datetime DESC) <= 500
