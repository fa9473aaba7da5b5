SELECT name AS symbol, interval_code, extended_session, max(n_bars) AS n_bars,
       count(*) AS request_count, min(requested_at) AS first_requested_at
FROM calls JOIN intervals USING (interval_code)
WHERE name IS NOT NULL AND n_bars >= 1 AND request_id NOT IN (
    SELECT request_id FROM response_messages WHERE contains(payload, 'series_completed')
)
GROUP BY name, interval_code, extended_session
