WITH known AS (
    SELECT request_id, n_bars, t.* EXCLUDE (factor), coalesce((
        SELECT product(ratio) FROM distinct_splits s
        WHERE s.symbol = t.symbol AND ex_date > trade_date AND ex_date <= requested_at::DATE
    ), 1) AS factor
    FROM calls c
    JOIN trades t ON t.symbol = c.name AND ts <= requested_at AND recv_ts <= requested_at
    WHERE regular AND interval_code = '1D' AND fut_contract IS NULL AND NOT extended_session
)
SELECT request_id, symbol, reg_open AS datetime,
       first(price / factor ORDER BY ts, seq) AS open, max(price / factor) AS high,
       min(price / factor) AS low, last(price / factor ORDER BY ts, seq) AS close,
       sum(coalesce(size * factor, 0)) AS volume
FROM known
GROUP BY request_id, n_bars, symbol, reg_open
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY reg_open DESC) <= n_bars
