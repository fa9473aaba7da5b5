SELECT symbol, row_number() OVER (ORDER BY match_rank, symbol)::INT AS position, match_rank,
       ticker, exchange, description, type
FROM (
    SELECT *, CASE WHEN lower(ticker) = 'metal' THEN 0
                   WHEN starts_with(lower(ticker), 'metal') THEN 1
                   WHEN contains(lower(ticker), 'metal') THEN 2
                   WHEN contains(lower(description), 'metal') THEN 3 END AS match_rank
    FROM instruments WHERE exchange = 'XCM'
)
WHERE match_rank IS NOT NULL
