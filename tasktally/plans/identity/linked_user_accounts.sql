WITH RECURSIVE contacts AS (
    SELECT user_id, 'email' AS kind, lower(trim(email, ' ')) AS contact FROM users
    UNION ALL
    SELECT user_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM users
), links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other
    FROM contacts a JOIN contacts b USING (kind, contact) WHERE contact <> ''
), reachable (user_id, reached) AS (
    SELECT user_id, user_id FROM users
    UNION
    SELECT user_id, other FROM reachable JOIN links ON one = reached
)
SELECT user_id, min(reached) AS group_id, count(*) AS group_size,
       coalesce(sum(n), 0)::BIGINT AS group_todos
FROM reachable
LEFT JOIN (SELECT user_id AS reached, count(todo_id) AS n FROM todos GROUP BY 1) USING (reached)
GROUP BY user_id
