SELECT series AS symbol, time_bucket(INTERVAL 60 MINUTE, ts, reg_open) AS datetime,
       first(price ORDER BY ts, seq) AS open, max(price) AS high,
       min(price) AS low, last(price ORDER BY ts, seq) AS close,
       sum(coalesce(size, 0)) AS volume, contract
FROM trades t
JOIN contract_ranks r ON r.contract = t.symbol AND r.trade_date = t.trade_date
WHERE regular AND contract_rank = 1
GROUP BY series, datetime, contract
QUALIFY row_number() OVER (PARTITION BY series ORDER BY datetime DESC) <= 1000
