SELECT request_id, name AS symbol, lp, ts AS lp_time
FROM calls c
ASOF LEFT JOIN (
    SELECT symbol, ts, arg_max(price, seq) AS lp FROM trades WHERE regular GROUP BY ALL
) t ON t.symbol = c.name AND t.ts <= c.requested_at
