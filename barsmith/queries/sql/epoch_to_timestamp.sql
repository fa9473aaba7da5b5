SELECT request_id, pos, v[1] AS epoch_seconds, datetime FROM block_entries
