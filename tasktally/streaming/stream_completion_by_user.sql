SELECT user_id, user_name,
       count(todo_id) AS total_todos, count(*) FILTER (completed) AS completed_todos,
       round_even(completed_todos / nullif(total_todos, 0) * 10000, 0) / 10000 AS completion_rate
FROM latest_payloads JOIN users USING (user_id) WHERE user_name IS NOT NULL
GROUP BY user_id, user_name
