-- Block entries with zeros for unreadable values, and no volume from the first of them on.
SELECT request_id, pos, symbol, datetime,
       coalesce(v[2], 0) AS open, coalesce(v[3], 0) AS high,
       coalesce(v[4], 0) AS low, coalesce(v[5], 0) AS close,
       CASE WHEN bool_or(list_count(v[2:6]) < 5) OVER (PARTITION BY request_id ORDER BY pos)
            THEN 0 ELSE v[6] END AS volume
FROM block_entries
