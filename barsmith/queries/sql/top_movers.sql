WITH changes AS (
    SELECT today.exchange, today.trade_date, today.symbol, today.close,
           earlier.close / coalesce((
               SELECT product(ratio) FROM distinct_splits s
               WHERE s.symbol = today.symbol
                 AND ex_date > earlier.trade_date AND ex_date <= today.trade_date
           ), 1) AS previous_close
    FROM traded_closes today
    ASOF JOIN traded_closes earlier
        ON earlier.symbol = today.symbol AND earlier.trade_date < today.trade_date
)
SELECT exchange, trade_date,
       row_number() OVER (
           PARTITION BY exchange, trade_date ORDER BY round(abs(chp), 6) DESC, symbol
       )::INT AS position,
       symbol, close, previous_close, chp
FROM (
    SELECT *, 100 * (close - previous_close) / previous_close AS chp
    FROM changes WHERE previous_close > 0
)
QUALIFY position <= 5
