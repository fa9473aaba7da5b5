SELECT request_id,
       CASE WHEN kept IS NULL THEN 'no_response'
            WHEN block IS NULL THEN 'no_data'
            WHEN timed < entries THEN 'malformed'
            WHEN NOT completed THEN 'partial' ELSE 'ok' END AS status,
       coalesce(timed, 0) AS bar_count, coalesce(kept, 0) AS message_count
FROM requests
LEFT JOIN (
    SELECT request_id, count(*) AS kept, bool_or(contains(payload, 'series_completed')) AS completed
    FROM response_messages GROUP BY ALL
) USING (request_id)
LEFT JOIN response_blocks USING (request_id)
LEFT JOIN (
    SELECT request_id, count(*) AS entries, count(datetime) AS timed FROM block_entries GROUP BY ALL
) USING (request_id)
