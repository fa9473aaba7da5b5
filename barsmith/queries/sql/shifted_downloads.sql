WITH tried AS (
    SELECT download_id, exchange, width, shift::INT AS shift, datetime - to_minutes(shift) AS start
    FROM (SELECT DISTINCT * FROM bars) JOIN intervals USING (interval_code),
         range(-720, 841, 15) AS offsets(shift)
    WHERE width IS NOT NULL OR unit = 'day'
), grid AS (
    SELECT exchange, width, true AS on_grid,
           unnest(if(width IS NULL, [reg_open], range(reg_open, reg_close, to_minutes(width))))
               AS start
    FROM sessions JOIN (SELECT DISTINCT exchange, width FROM tried) USING (exchange)
), fits AS (
    SELECT download_id, shift, count(*) AS bar_count, count(on_grid) AS on_grid
    FROM tried t
    LEFT JOIN grid g
        ON g.exchange = t.exchange AND g.width IS NOT DISTINCT FROM t.width AND g.start = t.start
    GROUP BY download_id, shift
)
SELECT download_id, bar_count,
       first(shift ORDER BY on_grid DESC, abs(shift), shift DESC) AS shift_minutes,
       max(on_grid) FILTER (shift = 0) AS on_grid_as_saved, max(on_grid) AS on_grid_unshifted,
       count(*) FILTER (on_grid = best) > 1 AS ambiguous
FROM (SELECT *, max(on_grid) OVER (PARTITION BY download_id) AS best FROM fits)
GROUP BY download_id, bar_count
HAVING shift_minutes <> 0
