WITH named AS (
    SELECT 'city' AS field_name, city AS spelling, user_id FROM users
    UNION ALL
    SELECT 'company_name', company_name, user_id FROM users
), spellings AS (
    SELECT field_name, spelling, count(DISTINCT user_id) AS user_count,
           count(todo_id) AS todo_count,
           trim(regexp_replace(lower(spelling), '[ \t\r\n]+', ' ', 'g'), ' ') AS form
    FROM named LEFT JOIN todos USING (user_id) WHERE spelling IS NOT NULL
    GROUP BY field_name, spelling
)
SELECT field_name, spelling,
       first_value(spelling) OVER (forms ORDER BY user_count DESC, spelling) AS usual_spelling,
       user_count, todo_count
FROM spellings WINDOW forms AS (PARTITION BY field_name, form)
QUALIFY count(*) OVER forms > 1
