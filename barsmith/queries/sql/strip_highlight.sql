SELECT search_id, replace(replace(body, '</em>', ''), '<em>', '') AS body FROM search_responses
