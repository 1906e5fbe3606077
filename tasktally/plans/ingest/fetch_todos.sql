SELECT run_id, request_id, attempt AS attempts, status, pow(2, attempt - 1) - 1 AS backoff_seconds,
       outcome, CASE WHEN outcome = 'saved' THEN body END AS body
FROM request_endings WHERE request_id IS NOT NULL
