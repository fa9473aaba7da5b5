-- Each symbol's last regular-hours price per trading day.
SELECT symbol, exchange, trade_date, factor, last(price ORDER BY ts, seq) AS close
FROM trades
WHERE regular
GROUP BY ALL
