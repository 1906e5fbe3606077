WITH RECURSIVE aliases AS (
    SELECT request_id, todo_id FROM todos WHERE todo_id <> request_id
), ended (request_id, root_id, hops) AS (
    SELECT request_id, todo_id, 1::BIGINT FROM aliases
    WHERE todo_id NOT IN (SELECT request_id FROM aliases)
    UNION ALL
    SELECT a.request_id, root_id, hops + 1 FROM ended e JOIN aliases a ON a.todo_id = e.request_id
)
SELECT request_id,
       CASE WHEN root_id IS NULL THEN 'loop'
            WHEN root_id IN (SELECT request_id FROM todos) THEN 'resolved'
            ELSE 'dangling' END AS outcome,
       root_id, hops
FROM aliases LEFT JOIN ended USING (request_id)
