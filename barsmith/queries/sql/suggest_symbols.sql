-- The built-in edit distance counts bytes, so one edit of a code point is spelled out here.
WITH compared AS (
    SELECT request_id, name, symbol AS suggestion, lower(name) AS a, lower(symbol) AS b
    FROM calls JOIN instruments ON abs(length(lower(name)) - length(lower(symbol))) <= 1
    WHERE NOT ends_with(name, '!') AND name NOT IN (SELECT symbol FROM instruments)
), near AS (
    SELECT *, (a <> b)::INT AS distance
    FROM compared
    WHERE list_bool_or([
        left(a, i) = left(b, i) AND (
            substr(a, i + 2) IN (substr(b, i + 2), substr(b, i + 1))
            OR substr(a, i + 1) = substr(b, i + 2)
        ) FOR i IN range(length(a) + 1)
    ])
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY distance, suggestion)::INT AS position,
       name, suggestion, distance
FROM near
QUALIFY position <= 3
