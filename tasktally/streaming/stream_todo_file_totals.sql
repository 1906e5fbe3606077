SELECT folder_id, count(*) AS todo_files, count(*) FILTER (malformed) AS malformed_files,
       count(todo_id) AS total_todos, count(*) FILTER (completed) AS completed_todos
FROM folder_todos GROUP BY folder_id
