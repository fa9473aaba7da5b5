SELECT symbol, interval_code, datetime, open, high, low, close, volume,
       row_number() OVER (PARTITION BY symbol, interval_code ORDER BY datetime DESC)::INT AS recency
FROM latest_bars
QUALIFY recency <= 10
