WITH owners AS (
    SELECT user_id, user_name, city IS NOT NULL AND company_name IS NOT NULL AS described,
           count(todo_id) AS total, count(*) FILTER (completed) AS done,
           round_even(done / nullif(total, 0) * 10000, 0) / 10000 AS rate
    FROM merged WHERE user_name IS NOT NULL GROUP BY user_id, user_name, described
)
SELECT * FROM (
    SELECT 'merged' AS preview,
           row_number() OVER (ORDER BY todo_id NULLS LAST, request_id)::INT AS row_no,
           user_id, user_name, todo_id, NULL::BIGINT AS total_todos,
           NULL::BIGINT AS completed_todos, NULL::DOUBLE AS completion_rate
    FROM merged
    UNION ALL
    SELECT 'todo_count_by_user', row_number() OVER (ORDER BY total DESC, user_id)::INT,
           user_id, user_name, NULL, total, NULL, NULL
    FROM owners
    UNION ALL
    SELECT 'completion_rate_by_user',
           row_number() OVER (ORDER BY rate DESC NULLS LAST, done DESC, user_id)::INT,
           user_id, user_name, NULL, total, done, rate
    FROM owners
    UNION ALL
    SELECT 'final_user_summary',
           row_number() OVER (ORDER BY rate DESC NULLS LAST, done DESC, user_id)::INT,
           user_id, user_name, NULL, total, done, rate
    FROM owners WHERE described
) WHERE row_no <= 5
