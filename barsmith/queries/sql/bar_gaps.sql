WITH spans AS (
    SELECT symbol, exchange, interval_code, min(datetime) AS earliest, max(datetime) AS latest
    FROM bars GROUP BY ALL
), expected AS (
    SELECT symbol, interval_code,
           unnest(if(width IS NULL, [reg_open], range(reg_open, reg_close, to_minutes(width))))
               AS datetime
    FROM spans JOIN intervals USING (interval_code) JOIN sessions USING (exchange)
    WHERE (width IS NOT NULL OR unit = 'day') AND reg_close > earliest AND reg_open <= latest
), marked AS (
    SELECT *,
           count(present) OVER (PARTITION BY symbol, interval_code ORDER BY datetime) AS seen,
           count(present) OVER (PARTITION BY symbol, interval_code) AS total
    FROM expected
    LEFT JOIN (SELECT DISTINCT symbol, interval_code, datetime, true AS present FROM bars)
        USING (symbol, interval_code, datetime)
)
SELECT symbol, interval_code, min(datetime) AS first_missing, max(datetime) AS last_missing,
       count(*) AS missing_bars
FROM marked
WHERE present IS NULL AND seen > 0 AND seen < total
GROUP BY symbol, interval_code, seen
