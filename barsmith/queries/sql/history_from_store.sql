SELECT request_id, symbol, datetime, open, high, low, close, volume
FROM calls c
JOIN latest_bars b ON b.symbol = c.name AND b.interval_code = c.interval_code
WHERE NOT extended_session
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY datetime DESC) <= n_bars
