SELECT symbol, seq, ts, price, median(price) OVER around AS median_price
FROM (SELECT DISTINCT * FROM ticks WHERE ts IS NOT NULL AND isfinite(price))
WINDOW around AS (PARTITION BY symbol ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
QUALIFY count(*) OVER around = 5 AND median_price > 0
    AND (price > 2 * median_price OR price < median_price / 2)
