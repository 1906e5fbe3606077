SELECT folder_id, outcome,
       (SELECT count(*) FROM folder_todos t WHERE t.folder_id = f.folder_id AND sound) AS todo_rows,
       (SELECT count(*) FROM folder_users u WHERE u.folder_id = f.folder_id AND sound) AS user_rows,
       (SELECT count(*) FROM folder_merged m WHERE m.folder_id = f.folder_id) AS merged_rows
FROM (SELECT *, outcome NOT IN ('malformed_file', 'duplicate_users') AS sound FROM folder_checks) f
