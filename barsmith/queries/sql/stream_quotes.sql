SELECT symbol, trade_date, last(price ORDER BY ts, seq) AS lp, max(ts) AS lp_time,
       sum(coalesce(size, 0)) AS volume
FROM trades
WHERE regular AND symbol IN (SELECT symbol FROM instruments WHERE update_mode = 'streaming')
GROUP BY ALL
