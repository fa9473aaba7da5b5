-- The newest version of every saved bar.
SELECT * FROM bars
QUALIFY row_number() OVER (
    PARTITION BY symbol, interval_code, datetime
    ORDER BY downloaded_at DESC, download_id DESC, pos DESC
) = 1
