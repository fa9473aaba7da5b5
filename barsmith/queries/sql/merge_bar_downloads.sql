SELECT symbol, interval_code, datetime, open, high, low, close, volume, download_id, downloaded_at,
       CASE earlier WHEN versions THEN 'kept' WHEN 0 THEN 'inserted' ELSE 'updated' END AS change
FROM latest_bars
JOIN (
    SELECT symbol, interval_code, datetime, count(*) AS versions,
           count_if(downloaded_at < TIMESTAMP '2024-12-01') AS earlier
    FROM bars GROUP BY ALL
) USING (symbol, interval_code, datetime)
