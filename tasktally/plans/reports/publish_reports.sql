WITH counted AS (
    SELECT unnest(['todo_count_by_user', 'completion_rate_by_user']) AS report,
           todo_id, completed, user_id, user_name
    FROM merged WHERE user_name IS NOT NULL
    UNION ALL BY NAME
    SELECT 'todo_count_by_city' AS report, todo_id, completed, city
    FROM merged WHERE city IS NOT NULL
    UNION ALL BY NAME
    SELECT 'completion_rate_by_company' AS report, todo_id, completed, company_name
    FROM merged WHERE company_name IS NOT NULL
    UNION ALL BY NAME
    SELECT 'final_user_summary' AS report, todo_id, completed,
           user_id, user_name, city, company_name
    FROM merged WHERE user_name IS NOT NULL AND city IS NOT NULL AND company_name IS NOT NULL
), grouped AS (
    SELECT report, user_id, user_name, city, company_name, count(todo_id) AS total_todos,
           CASE WHEN report NOT LIKE 'todo_count%' THEN count(*) FILTER (completed)
           END AS completed_todos,
           round_even(completed_todos / nullif(total_todos, 0) * 10000, 0) / 10000 AS rate
    FROM counted GROUP BY report, user_id, user_name, city, company_name
)
SELECT report,
       row_number() OVER (
           PARTITION BY report
           ORDER BY CASE WHEN report LIKE 'todo_count%' THEN total_todos END DESC,
                    rate DESC NULLS LAST, completed_todos DESC, user_id, city, company_name
       ) AS row_no,
       user_id, user_name, city, company_name, total_todos, completed_todos, rate AS completion_rate
FROM grouped
