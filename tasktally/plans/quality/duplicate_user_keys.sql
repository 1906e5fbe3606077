SELECT run_id, attempt, site_id, user_id, count(*) AS occurrences, min(user_no) AS first_user_no
FROM members GROUP BY run_id, attempt, site_id, user_id HAVING count(*) > 1
