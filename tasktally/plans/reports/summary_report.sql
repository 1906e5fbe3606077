WITH top_user AS (
    SELECT user_name, count(todo_id) AS n FROM merged WHERE user_name IS NOT NULL
    GROUP BY user_name ORDER BY n DESC, user_name LIMIT 1
), top_place AS (
    SELECT city, count(todo_id) AS n FROM merged WHERE city IS NOT NULL
    GROUP BY city ORDER BY n DESC, city LIMIT 1
)
SELECT count(todo_id) AS total_todos, count(DISTINCT user_id) AS total_users,
       count(DISTINCT city) AS total_cities, count(DISTINCT company_name) AS total_companies,
       count(*) FILTER (completed) AS completed_todos,
       printf('%.4f', completed_todos / nullif(total_todos, 0))::DOUBLE AS overall_completion_rate,
       (SELECT user_name FROM top_user) AS top_user_name,
       (SELECT n FROM top_user) AS top_user_todo_count,
       (SELECT city FROM top_place) AS top_city,
       (SELECT n FROM top_place) AS top_city_todo_count
FROM merged HAVING count(*) > 0
