SELECT request_id, name AS symbol, interval_code, n_bars, extended_session,
       CASE WHEN coalesce(typed, '') = '' THEN 'no_symbol'
            WHEN interval_code NOT IN (SELECT interval_code FROM intervals) THEN 'bad_interval'
            WHEN n_bars < 1 THEN 'bad_count' END AS problem
FROM calls
