SELECT exchange || ':' || ticker AS symbol,
       last(description ORDER BY searched_at, search_id, pos) AS description,
       last(type ORDER BY searched_at, search_id, pos) AS type,
       min(searched_at) AS first_seen, max(searched_at) AS last_seen, count(*) AS hit_count
FROM hits
WHERE exchange IS NOT NULL AND ticker IS NOT NULL
GROUP BY 1
