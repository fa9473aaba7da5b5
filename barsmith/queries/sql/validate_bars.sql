WITH checked AS (
    SELECT download_id, pos, symbol, datetime,
           coalesce(isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close), false)
               AS priced,
           [
               if(NOT (priced AND coalesce(isfinite(volume), false)), 'missing_value', NULL),
               if(0 IN (open, high, low, close), 'zero_price', NULL),
               if(priced AND (open < low OR close < low OR open > high OR close > high),
                  'bad_range', NULL),
               if(volume < 0, 'negative_volume', NULL),
               if(trade_date IS NULL, 'off_session', NULL),
               if(datetime <= lag(datetime) OVER (PARTITION BY download_id ORDER BY pos),
                  'out_of_order', NULL)
           ] AS faults
    FROM (SELECT DISTINCT * FROM bars) b
    LEFT JOIN sessions s
        ON s.exchange = b.exchange AND datetime >= reg_open AND datetime < reg_close
)
SELECT download_id, pos, fault, symbol, datetime
FROM checked, unnest(faults) AS f(fault)
WHERE fault IS NOT NULL
