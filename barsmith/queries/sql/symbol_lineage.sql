WITH RECURSIVE walks AS (
    SELECT symbol, symbol AS name, [symbol] AS visited, false AS looped FROM instruments
    UNION ALL
    SELECT w.symbol, i.original_name, list_append(visited, i.original_name),
           list_contains(visited, i.original_name)
    FROM walks w JOIN instruments i ON i.symbol = w.name AND i.original_name <> i.symbol
    WHERE NOT looped
)
SELECT symbol, if(looped, NULL, name) AS origin, if(looped, NULL, len(visited) - 1)::INT AS renames,
       looped
FROM walks
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY len(visited) DESC) = 1
