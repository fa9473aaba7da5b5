-- Every frame of every distinct message; document is its body if that is valid JSON.
SELECT request_id, msg_seq, recv_ts, (place - 1)::INT AS frame_no, stated_length,
       regexp_split_to_array(payload, '~m~[0-9]+~m~')[place + 1] AS body,
       CASE WHEN json_valid(body) THEN body::JSON END AS document
FROM (SELECT DISTINCT * FROM messages),
     unnest(regexp_extract_all(payload, '~m~([0-9]+)~m~', 1))
     WITH ORDINALITY AS f(stated_length, place)
