SELECT symbol, seq, 'regular' AS hours, ts, price, size, trade_date, reg_open AS anchor
FROM session_ticks WHERE regular
UNION ALL
SELECT symbol, seq, 'extended', ts, price, size, trade_date, ext_open
FROM session_ticks
