WITH staff AS (
    SELECT company_name, user_id, count(request_id) FILTER (completed IS NOT TRUE) AS n
    FROM users LEFT JOIN todos USING (user_id) GROUP BY company_name, user_id
), spread AS (
    SELECT company_name, sum(abs(a.n - b.n)) AS differences
    FROM staff a JOIN staff b USING (company_name) GROUP BY company_name
)
SELECT company_name, count(*) AS user_count, count(*) FILTER (n = 0) AS idle_users,
       sum(n)::BIGINT AS open_todos, max(n) / nullif(open_todos, 0) AS top_user_share,
       differences / nullif(2 * user_count * open_todos, 0) AS gini
FROM staff JOIN spread USING (company_name) GROUP BY company_name, differences
