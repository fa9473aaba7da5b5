WITH quotes AS (
    SELECT symbol, last(price ORDER BY ts, seq) AS lp, max(ts) AS lp_time,
           sum(coalesce(size, 0)) AS volume
    FROM trades
    WHERE regular AND ts <= TIMESTAMP '2024-12-18 21:30:00'
    GROUP BY symbol, trade_date
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) = 1
)
SELECT symbol, lp, lp_time, volume, description, local_description, language, exchange, fractional,
       is_tradable, minmov, minmove2, original_name, pricescale, pro_name, short_name, type,
       update_mode, currency_code
FROM instruments LEFT JOIN quotes USING (symbol)
