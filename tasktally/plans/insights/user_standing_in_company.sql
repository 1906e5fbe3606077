SELECT *, completed_todos / total_todos AS completion_rate,
       (sum(completed_todos) OVER company - completed_todos)
           / nullif(sum(total_todos) OVER company - total_todos, 0) AS peer_rate,
       rank() OVER (company ORDER BY completed_todos / total_todos DESC) AS company_rank
FROM (
    SELECT user_id, company_name,
           count(todo_id) AS total_todos, count(*) FILTER (completed) AS completed_todos
    FROM merged GROUP BY user_id, company_name
)
WHERE company_name IS NOT NULL AND total_todos > 0
WINDOW company AS (PARTITION BY company_name)
