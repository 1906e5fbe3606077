SELECT user_id, trim(regexp_replace(lower(title), '[ \t\r\n]+', ' ', 'g'), ' ') AS title_key,
       count(DISTINCT todo_id) AS distinct_todos, min(todo_id) AS first_todo_id,
       distinct_todos - count(DISTINCT todo_id) FILTER (completed) AS open_todos
FROM todos WHERE user_id IS NOT NULL AND title_key <> ''
GROUP BY user_id, title_key HAVING count(DISTINCT todo_id) > 1
