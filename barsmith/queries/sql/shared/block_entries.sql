-- The entries of each response's block, as texts and as numbers.
SELECT request_id, symbol, (place - 1)::INT AS pos, string_split(entry, ',') AS texts,
       [try_cast(text AS DOUBLE) FOR text IN texts] AS v,
       CASE WHEN v[1] >= -62135596800 AND v[1] < 253402300800
            THEN make_timestamp(round(v[1] * 1e6)::BIGINT) END AS datetime
FROM (
    SELECT request_id, symbol, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM (SELECT *, regexp_extract_all(block, '"v":\[([^\]]*)\]', 1) entries FROM response_blocks)
)
