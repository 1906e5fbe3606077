WITH grains AS (
    SELECT 'city_company' AS grain, city, company_name, user_id, todo_id, completed
    FROM todos JOIN users USING (user_id) WHERE city IS NOT NULL AND company_name IS NOT NULL
    UNION ALL
    SELECT 'city', city, NULL, user_id, todo_id, completed
    FROM todos JOIN users USING (user_id) WHERE city IS NOT NULL
    UNION ALL
    SELECT 'company', NULL, company_name, user_id, todo_id, completed
    FROM todos JOIN users USING (user_id) WHERE company_name IS NOT NULL
    UNION ALL
    SELECT 'all', NULL, NULL, user_id, todo_id, completed FROM todos
)
SELECT grain, city, company_name, count(DISTINCT user_id) AS total_users,
       count(todo_id) AS total_todos, count(*) FILTER (completed) AS completed_todos,
       round_even(completed_todos / nullif(total_todos, 0) * 10000, 0) / 10000 AS completion_rate
FROM grains GROUP BY grain, city, company_name
