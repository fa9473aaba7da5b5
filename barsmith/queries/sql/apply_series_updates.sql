WITH blocks AS (
    SELECT request_id, symbol, msg_seq, block_no,
           regexp_extract_all(block, '"v":\[([^\]]*)\]', 1) AS texts
    FROM (SELECT DISTINCT * FROM messages),
         unnest(regexp_extract_all(payload, '(?s)"s":\[\{.*?\}\]'))
         WITH ORDINALITY AS b(block, block_no)
), entries AS (
    SELECT request_id, symbol, msg_seq, block_no, entry_no,
           [try_cast(text AS DOUBLE) FOR text IN string_split(entry, ',')] AS v
    FROM (SELECT *, unnest(texts) AS entry, generate_subscripts(texts, 1) AS entry_no FROM blocks)
)
SELECT request_id, symbol, make_timestamp(round(v[1] * 1e6)::BIGINT) AS datetime,
       v[2] AS open, v[3] AS high, v[4] AS low, v[5] AS close, v[6] AS volume,
       count(*) OVER (PARTITION BY request_id, datetime) AS versions
FROM entries
WHERE v[1] >= -62135596800 AND v[1] < 253402300800
QUALIFY row_number() OVER (
    PARTITION BY request_id, datetime ORDER BY msg_seq DESC, block_no DESC, entry_no DESC
) = 1
