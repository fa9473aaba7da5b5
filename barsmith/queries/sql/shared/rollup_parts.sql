-- The newest saved bars with finite prices that lie in regular hours.
SELECT symbol, interval_code AS saved_code, datetime AS bar_time, trade_date, reg_open,
       open, high, low, close, volume
FROM latest_bars b
JOIN sessions s ON s.exchange = b.exchange AND datetime >= reg_open AND datetime < reg_close
WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
