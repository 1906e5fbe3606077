SELECT run_id,
       (SELECT count(DISTINCT request_id) FROM payloads WHERE run_id = r.run_id) AS todos_received,
       first_todo_at, first_users_at,
       CASE WHEN first_todo_at >= first_users_at THEN first_todo_at
            WHEN first_todo_at < first_users_at THEN first_users_at END AS ready_at
FROM (SELECT DISTINCT run_id FROM attempts) r
LEFT JOIN (SELECT run_id, min(logged_at) AS first_todo_at FROM payloads GROUP BY run_id)
    USING (run_id)
LEFT JOIN (SELECT run_id, min(logged_at) AS first_users_at FROM collections GROUP BY run_id)
    USING (run_id)
