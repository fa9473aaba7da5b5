WITH calendar AS (
    SELECT *, row_number() OVER (PARTITION BY exchange ORDER BY trade_date) AS session_no
    FROM sessions
), kept AS (
    SELECT symbol, b.exchange, session_no, close
    FROM latest_bars b JOIN calendar c ON c.exchange = b.exchange AND reg_open = datetime
    WHERE interval_code = '1D' AND isfinite(close) AND close > 0
), panel AS (
    SELECT symbol, trade_date, session_no
    FROM (
        SELECT symbol, exchange, min(session_no) AS low, max(session_no) AS high
        FROM kept GROUP BY ALL
    )
    JOIN calendar USING (exchange)
    WHERE session_no BETWEEN low AND high
)
SELECT p.symbol, trade_date, close, (p.session_no - k.session_no)::INT AS stale_sessions
FROM panel p ASOF JOIN kept k ON k.symbol = p.symbol AND k.session_no <= p.session_no
