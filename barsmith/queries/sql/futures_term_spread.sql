SELECT r.exchange, root, r.trade_date,
       max(contract) FILTER (contract_rank = 1) AS front_contract,
       max(contract) FILTER (contract_rank = 2) AS next_contract,
       max(close) FILTER (contract_rank = 1) AS front_close,
       max(close) FILTER (contract_rank = 2) AS next_close,
       next_close - front_close AS spread
FROM contract_ranks r
LEFT JOIN traded_closes c ON c.symbol = r.contract AND c.trade_date = r.trade_date
WHERE contract_rank <= 2
GROUP BY r.exchange, root, r.trade_date
HAVING count(close) > 0
