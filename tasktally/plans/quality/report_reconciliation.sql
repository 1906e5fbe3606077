WITH owned AS (
    SELECT t.user_id AS owner, u.* FROM todos t LEFT JOIN users u ON u.user_id = t.user_id
    WHERE todo_id IS NOT NULL
), placed AS (
    SELECT report, counted, owner, user_id,
           needs_name AND user_name IS NULL OR needs_city AND city IS NULL
               OR needs_company AND company_name IS NULL AS lacks_key
    FROM (VALUES ('todo_count_by_user', true, false, false),
                 ('completion_rate_by_user', true, false, false),
                 ('todo_count_by_city', false, true, false),
                 ('completion_rate_by_company', false, false, true),
                 ('final_user_summary', true, true, true)
    ) reports (report, needs_name, needs_city, needs_company)
    LEFT JOIN (SELECT true AS counted, * FROM owned) ON counted
)
SELECT report, count(counted) AS total_todos,
       count(counted) FILTER (owner IS NULL) AS no_owner_todos,
       count(owner) FILTER (user_id IS NULL) AS unknown_owner_todos,
       count(user_id) FILTER (lacks_key) AS null_key_todos,
       count(user_id) FILTER (NOT lacks_key) AS reported_todos
FROM placed GROUP BY report
