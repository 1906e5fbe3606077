WITH records AS (
    SELECT userid AS user_id, fetched_at, false AS refreshed
    FROM raw_todos ANTI JOIN payloads USING (request_id)
    UNION ALL
    SELECT user_id, sent_at, true FROM latest_payloads
)
SELECT company_name, count(*) AS todo_rows, count(*) FILTER (refreshed) AS refreshed_rows,
       refreshed_rows / todo_rows AS refreshed_share,
       min(fetched_at) AS oldest_fetched_at, max(fetched_at) AS newest_fetched_at
FROM records JOIN users USING (user_id) WHERE company_name IS NOT NULL
GROUP BY company_name
