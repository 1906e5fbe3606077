WITH stores AS (
    SELECT r.run_id, r.site_id, request_id, todo_id, user_id, completed
    FROM fetch_runs r LEFT JOIN payloads p ON p.site_id = r.site_id AND p.run_id <= r.run_id
    QUALIFY row_number() OVER (
        PARTITION BY r.run_id, request_id ORDER BY p.run_id DESC, attempt DESC
    ) = 1
)
SELECT run_id, site_id, count(request_id) AS stored_records,
       count(todo_id) AS total_todos, count(*) FILTER (completed) AS completed_todos,
       count(DISTINCT user_id) AS total_users
FROM stores GROUP BY run_id, site_id
