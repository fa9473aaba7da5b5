SELECT symbol, interval_code, datetime, open, high, low, close, volume, download_id, downloaded_at
FROM latest_bars
