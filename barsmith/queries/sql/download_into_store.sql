WITH versions AS (
    SELECT * EXCLUDE (exchange), false AS is_new FROM bars
    UNION ALL BY NAME
    SELECT symbol, interval_code, datetime, open, high, low, close, volume,
           request_id AS download_id, pos, requested_at AS downloaded_at, true AS is_new
    FROM filled_entries JOIN calls USING (request_id)
    WHERE datetime IS NOT NULL AND NOT extended_session
)
SELECT symbol, interval_code, datetime, open, high, low, close, volume, downloaded_at
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY symbol, interval_code, datetime
    ORDER BY downloaded_at DESC, download_id DESC, pos DESC, is_new DESC
) = 1
