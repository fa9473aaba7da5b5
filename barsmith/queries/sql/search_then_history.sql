SELECT search_id, symbol, datetime, open, high, low, close, volume
FROM hits h JOIN latest_bars b ON b.symbol = h.exchange || ':' || h.ticker
WHERE h.pos = 0 AND interval_code = '1D'
QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY datetime DESC) <= 10
