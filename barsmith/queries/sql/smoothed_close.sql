SELECT symbol, datetime, close,
       list_reduce(so_far, lambda ema, x: 2 / 13 * x + 11 / 13 * ema) AS ema_12,
       list_reduce(so_far, lambda ema, x: 2 / 27 * x + 25 / 27 * ema) AS ema_26
FROM (
    SELECT *, list(close) OVER (PARTITION BY symbol ORDER BY datetime) AS so_far
    FROM adjusted_closes
)
