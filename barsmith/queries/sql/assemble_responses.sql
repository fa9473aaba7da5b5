SELECT request_id, arg_min(symbol, msg_seq) AS symbol,
       string_agg(payload || chr(10), '' ORDER BY msg_seq) AS raw, count(*) AS message_count,
       bool_or(contains(payload, 'series_completed')) AS completed
FROM response_messages
GROUP BY request_id
