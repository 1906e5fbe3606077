WITH followed AS (
    SELECT a.run_id, a.request_id, a.attempt, bool_or(NOT b.retryable) AS was_ended,
           bool_or(
               b.attempt = a.attempt - 1
               AND epoch_us(a.sent_at) - epoch_us(b.sent_at) - coalesce(b.elapsed_ms, 0) * 1e3
                   < pow(2, b.attempt - 1) * 1e6
           ) AS hurried
    FROM attempts a
    LEFT JOIN attempts b ON b.run_id = a.run_id AND b.attempt < a.attempt
                        AND b.request_id IS NOT DISTINCT FROM a.request_id
    GROUP BY a.run_id, a.request_id, a.attempt
), judged AS (
    SELECT run_id,
           CASE WHEN allowed IS NULL OR request_id NOT BETWEEN start_id AND end_id THEN 'unasked'
                WHEN attempt NOT BETWEEN 1 AND allowed THEN 'over_limit'
                WHEN was_ended THEN 'after_end'
                WHEN hurried THEN 'too_soon' END AS breach
    FROM followed LEFT JOIN valid_runs USING (run_id)
)
SELECT run_id, count(*) AS attempts, count(*) FILTER (breach = 'unasked') AS unasked,
       count(*) FILTER (breach = 'over_limit') AS over_limit,
       count(*) FILTER (breach = 'after_end') AS after_end,
       count(*) FILTER (breach = 'too_soon') AS too_soon
FROM judged GROUP BY run_id
