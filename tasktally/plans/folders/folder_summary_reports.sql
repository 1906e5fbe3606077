WITH totals AS (
    SELECT folder_id, count(todo_id) AS total_todos, count(DISTINCT user_id) AS total_users,
           count(DISTINCT city) AS total_cities, count(DISTINCT company_name) AS total_companies,
           count(*) FILTER (completed) AS completed_todos,
           printf('%.4f', completed_todos / nullif(total_todos, 0))::DOUBLE
               AS overall_completion_rate
    FROM folder_merged GROUP BY folder_id
), top_users AS (
    SELECT folder_id, user_name AS top_user_name, count(todo_id) AS top_user_todo_count
    FROM folder_merged WHERE user_name IS NOT NULL GROUP BY folder_id, user_name
    QUALIFY row_number() OVER (PARTITION BY folder_id ORDER BY count(todo_id) DESC, user_name) = 1
), top_cities AS (
    SELECT folder_id, city AS top_city, count(todo_id) AS top_city_todo_count
    FROM folder_merged WHERE city IS NOT NULL GROUP BY folder_id, city
    QUALIFY row_number() OVER (PARTITION BY folder_id ORDER BY count(todo_id) DESC, city) = 1
)
SELECT * FROM totals LEFT JOIN top_users USING (folder_id) LEFT JOIN top_cities USING (folder_id)
