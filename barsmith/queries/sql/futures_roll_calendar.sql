SELECT contract, contract_rank, series AS symbol,
       min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS session_count
FROM contract_ranks
WHERE contract_rank <= 3
GROUP BY ALL
