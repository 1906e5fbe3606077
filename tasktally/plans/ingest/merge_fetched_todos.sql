SELECT request_id, id AS todo_id, userid AS user_id, title, completed, fetched_at,
       'kept' AS merge_action
FROM raw_todos ANTI JOIN payloads USING (request_id)
UNION ALL
SELECT p.request_id, p.todo_id, p.user_id, p.title, p.completed, p.sent_at,
       CASE WHEN t.request_id IS NULL THEN 'inserted'
            WHEN (p.todo_id, p.user_id, p.title, p.completed)
                 IS NOT DISTINCT FROM (t.todo_id, t.user_id, t.title, t.completed) THEN 'unchanged'
            ELSE 'updated' END
FROM latest_payloads p LEFT JOIN todos t ON t.request_id = p.request_id
