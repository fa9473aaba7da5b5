-- Each response's first block of bars.
SELECT request_id, symbol, regexp_extract(payload, '(?s)"s":\[\{.*?\}\]') AS block
FROM response_messages
WHERE block <> ''
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY msg_seq) = 1
