SELECT m.key AS field,
       CASE WHEN m.type = 'VARCHAR' THEN 'string'
            WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(m.type) END AS json_type,
       count(*) AS hit_count, count(DISTINCT search_id) AS search_count,
       min(searched_at) AS first_seen, max(searched_at) AS last_seen
FROM hits, json_each(hit) AS m
WHERE json_type(hit) = 'OBJECT'
GROUP BY 1, 2
