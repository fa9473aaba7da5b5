WITH returns AS (
    SELECT symbol, exchange, datetime,
           ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY datetime)) AS value
    FROM adjusted_closes
    QUALIFY value IS NOT NULL
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS pair_count,
       corr(a.value, b.value) AS correlation
FROM returns a JOIN returns b USING (exchange, datetime)
WHERE a.symbol < b.symbol
GROUP BY a.symbol, b.symbol
HAVING pair_count >= 20 AND correlation >= 0.8
   AND min(a.value) < max(a.value) AND min(b.value) < max(b.value)
