-- The elements of every search reply that is a JSON array, with their string members.
SELECT search_id, searched_at, (place - 1)::INT AS pos, hit,
       if(json_type(hit, '$.symbol') = 'VARCHAR', hit ->> '$.symbol', NULL) AS ticker,
       if(json_type(hit, '$.description') = 'VARCHAR', hit ->> '$.description', NULL)
           AS description,
       if(json_type(hit, '$.type') = 'VARCHAR', hit ->> '$.type', NULL) AS type,
       if(json_type(hit, '$.exchange') = 'VARCHAR', hit ->> '$.exchange', NULL) AS exchange,
       if(json_type(hit, '$.currency_code') = 'VARCHAR', hit ->> '$.currency_code', NULL)
           AS currency_code
FROM (
    SELECT search_id, searched_at, replace(replace(body, '</em>', ''), '<em>', '') AS plain,
           CASE WHEN json_valid(plain) THEN plain::JSON END AS reply
    FROM search_responses
), unnest(json_extract(reply, '$[*]')) WITH ORDINALITY AS h(hit, place)
