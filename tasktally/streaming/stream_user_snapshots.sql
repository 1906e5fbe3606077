SELECT site_id, user_id, run_id, user_name, email, city, company_name
FROM members
ANTI JOIN (
    SELECT run_id, attempt FROM members GROUP BY run_id, attempt, user_id HAVING count(*) > 1
) USING (run_id, attempt)
QUALIFY rank() OVER (PARTITION BY site_id ORDER BY run_id DESC, attempt DESC) = 1
