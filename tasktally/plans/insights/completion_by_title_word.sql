SELECT word, count(DISTINCT request_id) AS todo_rows,
       count(DISTINCT request_id) FILTER (completed) AS done_rows,
       count(DISTINCT user_id) AS total_users, done_rows / todo_rows AS done_share
FROM (SELECT *, unnest(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{Nd}]+')) AS word FROM todos)
GROUP BY word
