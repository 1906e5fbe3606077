SELECT user_id, 'no_user' AS mismatch, NULL::VARCHAR AS user_name, count(*) AS todo_rows,
       count(*) FILTER (completed) AS completed_todos
FROM todos ANTI JOIN users USING (user_id) GROUP BY user_id
UNION ALL
SELECT user_id, 'no_todos', user_name, 0, 0 FROM users ANTI JOIN todos USING (user_id)
