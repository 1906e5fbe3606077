SELECT request_id, run_id, attempt, if(completed, 'completed', 'reopened') AS change_kind,
       sent_at, user_id, lag(run_id) OVER fetches AS previous_run_id
FROM payloads WHERE completed IS NOT NULL
WINDOW fetches AS (PARTITION BY request_id ORDER BY run_id, attempt)
QUALIFY completed <> lag(completed) OVER fetches
