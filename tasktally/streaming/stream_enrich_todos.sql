SELECT request_id, run_id, attempt, sent_at, todo_id, user_id, title, completed,
       user_name, city, company_name
FROM payloads LEFT JOIN users USING (user_id)
