WITH records AS (
    SELECT request_id, user_id, completed, sent_at, run_id, attempt,
           make_timestamp(epoch_us(sent_at))::DATE AS known_from
    FROM payloads
    UNION ALL BY NAME
    SELECT request_id, user_id, completed, DATE '-infinity' AS known_from FROM todos
), standing AS (
    SELECT report_date, user_id, completed
    FROM (SELECT DISTINCT known_from AS report_date FROM records WHERE sent_at IS NOT NULL)
    JOIN records ON known_from <= report_date
    QUALIFY row_number() OVER (
        PARTITION BY report_date, request_id
        ORDER BY sent_at DESC NULLS LAST, run_id DESC, attempt DESC
    ) = 1
)
SELECT report_date, city, count(*) FILTER (completed IS NOT TRUE) AS open_todos,
       count(*) FILTER (completed) AS completed_todos
FROM standing JOIN users USING (user_id) WHERE city IS NOT NULL
GROUP BY report_date, city
