SELECT request_id, name AS symbol FROM calls
