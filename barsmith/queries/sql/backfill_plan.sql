WITH daily AS (
    SELECT * FROM bars WHERE interval_code = '1D'
), due AS (
    SELECT symbol, trade_date,
           NOT EXISTS (
               SELECT 1 FROM daily d
               WHERE d.symbol = f.symbol AND d.datetime = reg_open AND downloaded_at >= reg_close
           ) AS unsettled,
           row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS sessions_back
    FROM (SELECT symbol, exchange, min(datetime) AS earliest FROM daily GROUP BY ALL) f
    JOIN sessions s ON s.exchange = f.exchange AND reg_open >= earliest
)
SELECT symbol, min(trade_date) AS first_missing, count(*) AS missing_sessions,
       least(max(sessions_back), 5000)::INT AS n_bars
FROM due
WHERE unsettled
GROUP BY symbol
