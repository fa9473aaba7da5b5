SELECT request_id, sent.symbol, count(*) AS bar_count, sum(v[6]) AS volume
FROM block_entries sent JOIN filled_entries filled USING (request_id, pos, datetime)
WHERE isfinite(v[6]) AND v[6] <> filled.volume
GROUP BY ALL
