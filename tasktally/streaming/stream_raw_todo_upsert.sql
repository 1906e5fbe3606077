SELECT request_id, run_id, todo_id, user_id, title, completed, length(title) AS title_length,
       CASE WHEN completed THEN 'done' WHEN NOT completed THEN 'not_done' END AS completed_text
FROM latest_payloads
