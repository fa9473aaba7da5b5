SELECT * FROM traded_days WHERE symbol = 'XCR:QUVUSD' ORDER BY datetime DESC LIMIT 1460
