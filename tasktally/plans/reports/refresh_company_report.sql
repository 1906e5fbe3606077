WITH records AS (
    SELECT false AS is_new, user_id, todo_id, completed FROM todos
    UNION ALL
    SELECT true, user_id, todo_id, completed FROM todos ANTI JOIN payloads USING (request_id)
    UNION ALL
    SELECT true, user_id, todo_id, completed FROM latest_payloads
)
SELECT company_name,
       count(todo_id) FILTER (NOT is_new) AS old_total_todos,
       count(*) FILTER (completed AND NOT is_new) AS old_completed_todos,
       count(todo_id) FILTER (is_new) AS total_todos,
       count(*) FILTER (completed AND is_new) AS completed_todos,
       round_even(completed_todos / nullif(total_todos, 0) * 10000, 0) / 10000 AS completion_rate
FROM records JOIN users USING (user_id) WHERE company_name IS NOT NULL
GROUP BY company_name
