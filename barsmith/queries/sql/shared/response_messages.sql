-- The distinct messages that belong to their request's response.
SELECT * FROM (
    SELECT *, coalesce(
        contains(lag(payload) OVER earlier, 'series_completed')
        OR recv_ts > lag(recv_ts) OVER earlier + INTERVAL 5 SECOND, false) AS stops
    FROM (SELECT DISTINCT * FROM messages)
    WINDOW earlier AS (PARTITION BY request_id ORDER BY msg_seq)
)
QUALIFY NOT bool_or(stops) OVER (PARTITION BY request_id ORDER BY msg_seq)
