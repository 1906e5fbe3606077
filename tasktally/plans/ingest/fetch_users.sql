SELECT run_id, user_no, site_id, attempt AS attempts, * EXCLUDE (run_id, user_no, site_id, attempt)
FROM saved_members
