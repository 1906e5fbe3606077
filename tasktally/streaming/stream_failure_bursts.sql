WITH gaps AS (
    SELECT site_id, sent_at, request_id,
           epoch_us(sent_at) - epoch_us(lag(sent_at) OVER (PARTITION BY site_id ORDER BY sent_at))
               AS gap
    FROM attempts WHERE source_name = 'todos' AND retryable
), numbered AS (
    SELECT *, count(*) FILTER (gap > 60e6) OVER (PARTITION BY site_id ORDER BY sent_at) AS burst
    FROM gaps
)
SELECT site_id, min(sent_at) AS first_at, max(sent_at) AS last_at, count(*) AS failures,
       count(DISTINCT request_id) AS requests
FROM numbered GROUP BY site_id, burst HAVING count(*) >= 3
