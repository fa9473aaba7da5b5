SELECT contract, seq, series AS symbol, t.trade_date, ts, price, size
FROM session_ticks t
JOIN contract_ranks r ON r.contract = t.symbol AND r.trade_date = t.trade_date
WHERE regular AND contract_rank <= 2
