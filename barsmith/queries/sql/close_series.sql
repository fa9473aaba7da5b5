SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY datetime) - 1)::INT AS bar_no,
       datetime, close
FROM (
    SELECT * FROM latest_bars WHERE interval_code = '1D'
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY datetime DESC) <= 1460
)
