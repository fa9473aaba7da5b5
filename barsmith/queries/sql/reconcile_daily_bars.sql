WITH saved AS (
    SELECT symbol, trade_date, close / factor AS saved_close
    FROM factored_bars b JOIN sessions s ON s.exchange = b.exchange AND reg_open = datetime
    WHERE interval_code = '1D' AND isfinite(close)
), traded AS (
    SELECT symbol, trade_date, close / factor AS tick_close FROM traded_closes
)
SELECT symbol, trade_date, saved_close, tick_close,
       saved_close / nullif(tick_close, 0) AS close_ratio,
       CASE WHEN saved_close IS NULL THEN 'ticks_only'
            WHEN tick_close IS NULL THEN 'saved_only' ELSE 'both' END AS status
FROM saved FULL JOIN traded USING (symbol, trade_date)
WHERE symbol IN (SELECT symbol FROM saved INTERSECT SELECT symbol FROM traded)
