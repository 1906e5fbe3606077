SELECT CASE WHEN title_length > 100 THEN 100 ELSE title_length // 10 * 10 END::INT AS length_from,
       count(*) FILTER (completed) AS done_rows, count(*) FILTER (NOT completed) AS not_done_rows,
       count(*) FILTER (completed IS NULL) AS unflagged_rows, done_rows / count(*) AS done_share
FROM todos GROUP BY length_from
