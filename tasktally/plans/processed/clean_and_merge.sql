SELECT * EXCLUDE (request_id) FROM merged
