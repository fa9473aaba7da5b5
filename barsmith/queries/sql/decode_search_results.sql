-- Leaves out the whole hit, which may be spelled in more than one way.
SELECT search_id, pos, ticker AS symbol, description, type, exchange, currency_code FROM hits
