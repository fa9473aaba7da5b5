SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY match_rank, symbol)::INT AS position,
       symbol, match_rank
FROM (
    SELECT search_id, symbol,
           CASE WHEN lower(ticker) = lower(text) THEN 0
                WHEN starts_with(lower(ticker), lower(text)) THEN 1
                WHEN contains(lower(ticker), lower(text)) THEN 2
                WHEN contains(lower(description), lower(text)) THEN 3 END AS match_rank
    FROM search_responses s JOIN instruments i ON coalesce(s.exchange, '') IN ('', i.exchange)
)
WHERE match_rank IS NOT NULL
QUALIFY position <= 10
