WITH known AS (
    SELECT * FROM trades WHERE ts <= TIMESTAMP '2024-12-18 21:30:00'
), latest AS (
    SELECT * FROM known WHERE regular
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, seq DESC) = 1
), compared AS (
    SELECT l.symbol, l.price AS lp, l.ts AS lp_time,
           sum(coalesce(k.size, 0)) FILTER (k.regular AND k.trade_date = l.trade_date) AS volume,
           last(k.price ORDER BY k.ts, k.seq) FILTER (k.regular AND k.trade_date < l.trade_date)
               AS previous,
           last(k.price ORDER BY k.ts, k.seq) FILTER ((k.ts, k.seq) > (l.ts, l.seq)) AS rtc
    FROM latest l JOIN known k USING (symbol)
    GROUP BY ALL
), phases AS (
    SELECT exchange, TIMESTAMP '2024-12-18 21:30:00' AS as_of,
           CASE WHEN as_of < reg_open THEN 'pre' WHEN as_of < reg_close THEN 'regular'
                ELSE 'post' END AS phase
    FROM sessions
    WHERE as_of >= ext_open AND as_of < ext_close
)
SELECT symbol, lp, lp_time, volume, lp - previous AS ch,
       100 * (lp - previous) / nullif(previous, 0) AS chp,
       rtc, 100 * (rtc - lp) / nullif(lp, 0) AS rchp, coalesce(phase, 'closed') AS current_session,
       description, local_description, language, exchange, fractional, is_tradable, minmov,
       minmove2, original_name, pricescale, pro_name, short_name, type, update_mode, currency_code
FROM instruments LEFT JOIN compared USING (symbol) LEFT JOIN phases USING (exchange)
