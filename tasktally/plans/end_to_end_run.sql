WITH stored_todos AS (
    SELECT * FROM saved_payloads QUALIFY run_id = max(run_id) OVER (PARTITION BY request_id)
), stored_users AS (
    SELECT * FROM saved_members QUALIFY run_id = max(run_id) OVER (PARTITION BY site_id)
)
SELECT user_id, user_name, city, company_name,
       count(todo_id) AS total_todos, count(*) FILTER (completed) AS completed_todos,
       round_even(completed_todos / nullif(total_todos, 0) * 10000, 0) / 10000 AS completion_rate
FROM stored_todos JOIN stored_users USING (user_id)
WHERE user_name IS NOT NULL AND city IS NOT NULL AND company_name IS NOT NULL
GROUP BY user_id, user_name, city, company_name
