WITH returns AS (
    SELECT symbol, trade_date,
           ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY datetime)) AS value
    FROM adjusted_closes c JOIN sessions s ON s.exchange = c.exchange AND reg_open = datetime
    QUALIFY value IS NOT NULL
)
SELECT y.symbol, count(*) AS pair_count,
       if(count(DISTINCT x.value) > 1, regr_slope(y.value, x.value), NULL) AS beta,
       if(count(DISTINCT x.value) > 1 AND count(DISTINCT y.value) > 1, corr(y.value, x.value), NULL)
           AS correlation
FROM returns y JOIN returns x USING (trade_date)
WHERE x.symbol = 'XUS:OMVIA' AND y.symbol <> x.symbol
GROUP BY y.symbol
HAVING count(*) >= 20
