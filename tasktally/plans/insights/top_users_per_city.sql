SELECT city, row_number() OVER (PARTITION BY city ORDER BY todo_count DESC, user_id)::INT AS place,
       user_id, user_name, todo_count,
       todo_count / sum(todo_count) OVER (PARTITION BY city) AS city_share
FROM (SELECT city, user_id, user_name, count(todo_id) AS todo_count FROM merged GROUP BY ALL)
WHERE city IS NOT NULL AND todo_count > 0
QUALIFY place <= 3
