SELECT * FROM filled_entries
