SELECT request_id,
       CASE WHEN completed_at IS NOT NULL THEN 'completed'
            WHEN message_count = 0 THEN 'no_response' ELSE 'timed_out' END AS status,
       message_count, completed_at
FROM (
    SELECT r.request_id, count(msg_seq) AS message_count,
           min(recv_ts) FILTER (contains(payload, 'series_completed')) AS completed_at
    FROM requests r
    LEFT JOIN (SELECT DISTINCT * FROM messages) m ON m.request_id = r.request_id
        AND recv_ts BETWEEN requested_at AND requested_at + INTERVAL 60 SECOND
    GROUP BY r.request_id
)
