-- Positive saved daily closes in current share units.
SELECT symbol, exchange, datetime, close / factor AS close
FROM factored_bars
WHERE interval_code = '1D' AND isfinite(close) AND close > 0
