WITH known AS (
    SELECT *, TIMESTAMP '2024-12-18 21:30:00' AS as_of FROM trades WHERE ts <= as_of
), latest AS (
    SELECT * FROM known WHERE regular
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, seq DESC) = 1
), compared AS (
    SELECT l.symbol, l.exchange, l.as_of, l.price AS lp,
           last(k.price ORDER BY k.ts, k.seq) FILTER (k.regular AND k.trade_date < l.trade_date)
               AS previous,
           last(k.price ORDER BY k.ts, k.seq) FILTER ((k.ts, k.seq) > (l.ts, l.seq)) AS rtc
    FROM latest l JOIN known k USING (symbol)
    GROUP BY ALL
)
SELECT symbol, lp, lp - previous AS ch, 100 * (lp - previous) / nullif(previous, 0) AS chp,
       rtc, 100 * (rtc - lp) / nullif(lp, 0) AS rchp,
       CASE WHEN as_of < reg_open THEN 'pre' WHEN as_of < reg_close THEN 'regular'
            WHEN as_of < ext_close THEN 'post' ELSE 'closed' END AS current_session
FROM compared c
LEFT JOIN sessions s ON s.exchange = c.exchange AND as_of >= ext_open AND as_of < ext_close
