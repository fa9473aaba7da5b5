WITH continuous AS (
    SELECT DISTINCT exchange || ':' || root || digit || '!' AS name, exchange, root,
           digit::INT AS contract_rank
    FROM contracts, range(1, 10) AS digits(digit)
)
SELECT request_id, c.name AS symbol,
       CASE WHEN i.symbol IS NOT NULL THEN 'instrument'
            WHEN f.name IS NOT NULL THEN 'continuous' ELSE 'unknown' END AS kind,
       coalesce(i.exchange, f.exchange) AS exchange, root, contract_rank, description
FROM calls c
LEFT JOIN instruments i ON i.symbol = c.name
LEFT JOIN continuous f ON f.name = c.name AND i.symbol IS NULL
