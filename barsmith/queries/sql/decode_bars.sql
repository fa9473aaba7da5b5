SELECT * FROM filled_entries WHERE datetime IS NOT NULL
