SELECT request_id, todo_id, user_id, completed, count(*) AS misses, min(sent_at) AS missing_since
FROM todos JOIN attempts a USING (request_id)
WHERE status = 404 AND NOT EXISTS (
    FROM payloads p
    WHERE p.request_id = a.request_id AND (p.run_id, p.attempt) > (a.run_id, a.attempt)
)
GROUP BY request_id, todo_id, user_id, completed
