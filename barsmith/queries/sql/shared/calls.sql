-- Requests with their whole name and their defaults.
SELECT request_id, requested_at, symbol AS typed, fut_contract,
       CASE WHEN contains(symbol, ':') THEN symbol
            ELSE coalesce(exchange, 'NSE') || ':' || symbol || coalesce(fut_contract || '!', '')
       END AS name,
       coalesce(interval_code, '1D') AS interval_code,
       least(coalesce(n_bars, 10), 5000) AS n_bars,
       coalesce(extended_session, false) AS extended_session
FROM requests
