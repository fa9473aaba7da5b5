WITH updates AS (
    SELECT *, document ->> '$.p[1].n' AS symbol, document -> '$.p[1].v' AS sent
    FROM frames
    WHERE (document ->> '$.m') = 'quote_data'
      AND json_type(document, '$.p[1].n') = 'VARCHAR' AND json_type(document, '$.p[1].v') = 'OBJECT'
), fields AS (
    SELECT symbol, m.key,
           CASE WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN m.value::DOUBLE END AS number,
           CASE WHEN m.type = 'VARCHAR' THEN m.value ->> '$' END AS text
    FROM updates, json_each(sent) AS m
    QUALIFY row_number() OVER (
        PARTITION BY symbol, m.key
        ORDER BY recv_ts DESC, request_id DESC, msg_seq DESC, frame_no DESC
    ) = 1
)
SELECT symbol,
       max(number) FILTER (key = 'lp') AS lp,
       make_timestamp(round(1e6 * max(number) FILTER (
           key = 'lp_time' AND number >= -62135596800 AND number < 253402300800
       ))::BIGINT) AS lp_time,
       max(number) FILTER (key = 'volume') AS volume,
       max(number) FILTER (key = 'ch') AS ch,
       max(number) FILTER (key = 'chp') AS chp,
       max(number) FILTER (key = 'rtc') AS rtc,
       max(number) FILTER (key = 'rchp') AS rchp,
       max(text) FILTER (key = 'current_session') AS current_session,
       max(text) FILTER (key = 'description') AS description,
       update_count
FROM (SELECT symbol, count(*) AS update_count FROM updates GROUP BY symbol)
LEFT JOIN fields USING (symbol)
GROUP BY symbol, update_count
