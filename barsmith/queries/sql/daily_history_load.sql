SELECT * FROM traded_days
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY datetime DESC) <= 1460
