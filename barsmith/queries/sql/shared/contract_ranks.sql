-- The rank of every unexpired contract on every trading day.
SELECT c.symbol AS contract, c.exchange, root, trade_date,
       row_number() OVER (
           PARTITION BY c.exchange, root, trade_date ORDER BY expiry, c.symbol
       )::INT AS contract_rank,
       c.exchange || ':' || root || contract_rank || '!' AS series
FROM contracts c
JOIN sessions s ON s.exchange = c.exchange AND c.expiry >= s.trade_date
