SELECT request_id, pos, symbol, datetime,
       v[2] AS open, v[3] AS high, v[4] AS low, v[5] AS close, v[6] AS volume
FROM block_entries
WHERE datetime IS NOT NULL
