SELECT symbol, exchange, datetime, open, high, low, close, volume
FROM latest_bars
WHERE interval_code = '1D'
