WITH hourly AS (
    SELECT symbol, exchange, time_bucket(INTERVAL 60 MINUTE, ts, reg_open) AS datetime,
           first(price / factor ORDER BY ts, seq) AS open, max(price / factor) AS high,
           min(price / factor) AS low, last(price / factor ORDER BY ts, seq) AS close,
           sum(coalesce(size * factor, 0)) AS volume
    FROM trades
    WHERE regular
    GROUP BY symbol, exchange, datetime
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY datetime DESC) <= 1000
)
SELECT symbol, exchange, datetime, timezone(tz, timezone('UTC', datetime)) AS local_datetime,
       open, high, low, close, volume
FROM hourly LEFT JOIN exchanges USING (exchange)
