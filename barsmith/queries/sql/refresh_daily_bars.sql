SELECT symbol, trade_date,
       first(price ORDER BY ts, seq) AS open, max(price) AS high,
       min(price) AS low, last(price ORDER BY ts, seq) AS close,
       sum(coalesce(size, 0)) AS volume, count(*) AS tick_count,
       CASE count_if(recv_ts < TIMESTAMP '2024-12-18 15:00:00')
            WHEN count(*) THEN 'kept' WHEN 0 THEN 'inserted' ELSE 'updated' END AS change
FROM trades
WHERE regular
GROUP BY symbol, trade_date
