-- Leaves out params, which may be spelled in more than one way.
SELECT request_id, msg_seq, frame_no,
       coalesce(try_cast(stated_length AS BIGINT) = length(body), false) AS length_ok,
       if(json_type(document, '$.m') = 'VARCHAR', document ->> '$.m', NULL) AS method,
       if(json_type(document, '$.p') = 'ARRAY', json_array_length(document, '$.p'), NULL)::INT
           AS param_count
FROM frames
