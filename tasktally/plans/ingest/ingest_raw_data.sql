SELECT run_id, site_id, end_id - start_id + 1 AS todos_requested,
       (SELECT count(*) FROM saved_payloads p WHERE p.run_id = r.run_id) AS todos_saved,
       (SELECT count(*) FROM saved_members m WHERE m.run_id = r.run_id) AS users_saved
FROM valid_runs r
