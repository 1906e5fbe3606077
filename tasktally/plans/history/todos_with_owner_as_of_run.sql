WITH placed AS (
    SELECT p.*, c.run_id AS users_run_id, c.attempt AS users_attempt
    FROM payloads p LEFT JOIN collections c ON c.site_id = p.site_id AND c.run_id <= p.run_id
    QUALIFY row_number() OVER (
        PARTITION BY p.request_id, p.run_id, p.attempt ORDER BY c.run_id DESC, c.attempt DESC
    ) = 1
)
SELECT p.request_id, p.run_id, p.attempt, p.user_id, completed, users_run_id,
       user_name, city, company_name
FROM placed p
LEFT JOIN members m ON m.run_id = users_run_id AND m.attempt = users_attempt
                   AND m.user_id IS NOT DISTINCT FROM p.user_id
QUALIFY row_number() OVER (PARTITION BY p.request_id, p.run_id, p.attempt ORDER BY user_no) = 1
