-- Session ticks with a finite price, and the product of the later splits' ratios.
SELECT *, coalesce((
    SELECT product(ratio) FROM distinct_splits s
    WHERE s.symbol = t.symbol AND s.ex_date > t.trade_date
), 1) AS factor
FROM session_ticks t
WHERE isfinite(price)
