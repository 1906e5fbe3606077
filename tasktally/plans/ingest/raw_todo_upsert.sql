SELECT request_id, run_id, attempt, body, first_run_id, runs_saved
FROM latest_payloads
JOIN (
    SELECT request_id, min(run_id) AS first_run_id, count(DISTINCT run_id) AS runs_saved
    FROM payloads GROUP BY request_id
) USING (request_id)
