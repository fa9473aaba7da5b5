SELECT exchange, recv_ts::DATE AS recv_date,
       CASE WHEN copy_no > 1 THEN 'repeat'
            WHEN ts IS NULL THEN 'no_time'
            WHEN price IS NULL OR NOT isfinite(price) THEN 'bad_price'
            WHEN symbol NOT IN (SELECT symbol FROM instruments) THEN 'unknown_symbol'
            ELSE 'accepted' END AS outcome,
       count(*) AS row_count
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, seq) AS copy_no FROM ticks)
GROUP BY 1, 2, 3
