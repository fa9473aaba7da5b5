SELECT * FROM traded_days WHERE symbol = 'XIN:TALUMO' ORDER BY datetime DESC LIMIT 10
