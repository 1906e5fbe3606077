WITH held AS (
    SELECT todo_id, count(*) AS n, count(DISTINCT (user_id, title, completed)) AS records
    FROM todos GROUP BY todo_id
)
SELECT request_id, todo_id,
       CASE WHEN todo_id IS NULL THEN 'missing' WHEN todo_id <> request_id THEN 'foreign'
            ELSE 'own' END AS id_state,
       coalesce(n, 1) AS holders, coalesce(records, 1) > 1 AS conflicting
FROM todos LEFT JOIN held USING (todo_id) WHERE id_state <> 'own' OR n > 1
