SELECT * EXCLUDE (request_id) FROM todos
