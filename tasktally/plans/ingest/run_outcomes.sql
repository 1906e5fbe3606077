SELECT run_id, site_id,
       CASE WHEN start_id > end_id THEN 'bad_range'
            WHEN concurrency < 1 THEN 'bad_concurrency'
            WHEN max_retries < 1 THEN 'bad_max_retries'
            WHEN run_id NOT IN (SELECT run_id FROM saved_payloads) THEN 'no_todos'
            WHEN run_id NOT IN (SELECT run_id FROM saved_members) THEN 'no_users'
            WHEN run_id IN (SELECT run_id FROM saved_members
                            GROUP BY run_id, user_id HAVING count(*) > 1) THEN 'duplicate_users'
            ELSE 'completed' END AS outcome
FROM fetch_runs
