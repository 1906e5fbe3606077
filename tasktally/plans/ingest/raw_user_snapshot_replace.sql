SELECT site_id, user_no, run_id, user_id, user_name, city, company_name FROM members
QUALIFY rank() OVER (PARTITION BY site_id ORDER BY run_id DESC, attempt DESC) = 1
