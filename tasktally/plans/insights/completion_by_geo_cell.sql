SELECT floor(lat)::INT AS lat_cell, floor(lng)::INT AS lng_cell,
       count(DISTINCT user_id) AS total_users,
       count(todo_id) AS total_todos, count(*) FILTER (completed) AS completed_todos,
       completed_todos / nullif(total_todos, 0) AS completion_rate
FROM todos JOIN users USING (user_id) LEFT JOIN located USING (user_id)
GROUP BY lat_cell, lng_cell
