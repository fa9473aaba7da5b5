SELECT request_id, pos, ['open', 'high', 'low', 'close', 'volume'][place] AS field,
       regexp_replace(text, '".*"', '""') AS text,
       coalesce(try_cast(text AS DOUBLE), 0) AS value
FROM block_entries, unnest(texts[2:6]) WITH ORDINALITY AS t(text, place)
