WITH changed AS (
    SELECT * FROM (SELECT DISTINCT * FROM bars)
    QUALIFY [open, high, low, close, volume] IS DISTINCT FROM lag([open, high, low, close, volume])
        OVER (PARTITION BY symbol, interval_code, datetime ORDER BY downloaded_at, download_id, pos)
)
SELECT symbol, interval_code, datetime, (row_number() OVER versions)::INT AS version,
       open, high, low, close, volume,
       downloaded_at AS valid_from, lead(downloaded_at) OVER versions AS valid_to
FROM changed
WINDOW versions AS (
    PARTITION BY symbol, interval_code, datetime ORDER BY downloaded_at, download_id, pos
)
