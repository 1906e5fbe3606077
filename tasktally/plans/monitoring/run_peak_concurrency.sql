WITH flights AS (
    SELECT run_id, sent_at, epoch_us(sent_at) + elapsed_ms::BIGINT * 1000 AS landed
    FROM attempts WHERE source_name = 'todos' AND elapsed_ms > 0
), peaks AS (
    SELECT s.run_id, s.sent_at AS peak_at, count(*) AS n
    FROM (SELECT DISTINCT run_id, sent_at FROM flights) s
    JOIN flights f
        ON f.run_id = s.run_id AND f.sent_at <= s.sent_at AND epoch_us(s.sent_at) < f.landed
    GROUP BY s.run_id, s.sent_at
    QUALIFY row_number() OVER (PARTITION BY s.run_id ORDER BY n DESC, s.sent_at) = 1
)
SELECT run_id, coalesce(n, 0) AS peak_in_flight, peak_at, coalesce(concurrency, 5) AS allowed,
       peak_in_flight > allowed AND peak_in_flight > 0 AS exceeded
FROM fetch_runs LEFT JOIN peaks USING (run_id)
