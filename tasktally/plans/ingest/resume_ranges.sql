WITH settling AS (
    SELECT request_id, run_id FROM payloads
    UNION ALL
    SELECT request_id, run_id FROM todo_responses WHERE status = 404
), unsettled AS (
    SELECT run_id, site_id, id, id - row_number() OVER (PARTITION BY run_id ORDER BY id) AS stretch
    FROM (SELECT *, unnest(generate_series(start_id, end_id)) AS id FROM valid_runs) r
    WHERE NOT EXISTS (FROM settling s WHERE s.request_id = r.id AND s.run_id >= r.run_id)
)
SELECT run_id, site_id, min(id) AS start_id, max(id) AS end_id, count(*) AS id_count
FROM unsettled GROUP BY run_id, site_id, stretch
