WITH followed AS (
    SELECT a.source_name, a.run_id, a.request_id, a.attempt,
           coalesce(a.status::VARCHAR, a.failure, 'unknown') AS cause,
           count(b.attempt) > 0 AS was_retried,
           bool_or(b.succeeded AND b.attempt - 1 = a.attempt) AS next_was_good,
           bool_or(b.succeeded) AS any_was_good
    FROM attempts a
    LEFT JOIN attempts b ON b.run_id = a.run_id AND b.attempt > a.attempt
                        AND b.request_id IS NOT DISTINCT FROM a.request_id
    WHERE NOT a.succeeded GROUP BY ALL
)
SELECT source_name, attempt, cause, count(*) AS failures, count(*) FILTER (was_retried) AS retried,
       count(*) FILTER (next_was_good) AS next_succeeded,
       count(*) FILTER (any_was_good) AS recovered
FROM followed GROUP BY source_name, attempt, cause
