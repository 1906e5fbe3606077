WITH openings AS (
    SELECT * FROM payloads WHERE NOT completed
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY sent_at, run_id, attempt) = 1
), spells AS (
    SELECT o.request_id, o.user_id,
           min(epoch_us(p.sent_at) - epoch_us(o.sent_at)) / 3600e6 AS hours_open
    FROM openings o
    LEFT JOIN payloads p ON p.request_id = o.request_id AND p.completed
        AND (p.sent_at, p.run_id, p.attempt) > (o.sent_at, o.run_id, o.attempt)
    GROUP BY o.request_id, o.user_id
)
SELECT company_name, count(*) AS opened_todos, count(hours_open) AS closed_todos,
       avg(hours_open) AS mean_hours, median(hours_open) AS median_hours
FROM spells JOIN users USING (user_id) WHERE company_name IS NOT NULL
GROUP BY company_name
