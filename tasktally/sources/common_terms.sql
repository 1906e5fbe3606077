-- Terms that the jobs' statements share. DuckDB accepts NaN and trailing commas in JSON and takes
-- the first of a repeated key, so the statements say nothing about bodies that have those.
WITH todos AS (
    SELECT request_id, id AS todo_id, userid AS user_id, title, completed,
           length(title) AS title_length,
           CASE WHEN completed THEN 'done' WHEN NOT completed THEN 'not_done' END AS completed_text
    FROM raw_todos
), users AS (
    SELECT id AS user_id, name AS user_name, username, email, phone, website,
           company.name AS company_name, address.city AS city, address.zipcode AS zipcode,
           address.geo.lat AS geo_lat, address.geo.lng AS geo_lng
    FROM raw_users
), merged AS (
    SELECT * FROM todos LEFT JOIN users USING (user_id) WHERE EXISTS (FROM raw_users)
), located AS (
    SELECT user_id, city, TRY_CAST(geo_lat AS DOUBLE) AS lat, TRY_CAST(geo_lng AS DOUBLE) AS lng
    FROM users
    WHERE regexp_full_match(geo_lat, '-?[0-9]+(\.[0-9]+)?') AND abs(lat) <= 90
      AND regexp_full_match(geo_lng, '-?[0-9]+(\.[0-9]+)?') AND abs(lng) <= 180
), valid_runs AS (
    SELECT run_id, site_id, start_id, end_id, coalesce(max_retries, 3) AS allowed
    FROM fetch_runs
    WHERE start_id <= end_id AND coalesce(concurrency, 5) > 0 AND coalesce(max_retries, 3) > 0
), attempts AS (
    SELECT *, TRY_CAST(body AS JSON) AS doc,
           coalesce(status BETWEEN 200 AND 299, false) AS succeeded,
           CASE WHEN status IS NULL THEN coalesce(failure IN ('timeout', 'network'), false)
                ELSE status NOT BETWEEN 200 AND 299 AND status NOT BETWEEN 400 AND 499
           END AS retryable
    FROM (
        SELECT DISTINCT 'todos' AS source_name, * FROM todo_responses
        UNION ALL BY NAME
        SELECT DISTINCT 'users' AS source_name, * FROM user_responses
    )
), files AS (
    SELECT folder_id, file_path, TRY_CAST(file_text AS JSON) AS doc,
           regexp_full_match(file_path, 'todos/[^/]*\.json') AS is_todo,
           file_path = 'users/users.json' AS is_users,
           (is_todo OR is_users) AND json_type(doc) IS DISTINCT FROM 'OBJECT' AS malformed
    FROM raw_files
), todo_documents AS NOT MATERIALIZED (
    SELECT *,
           CASE WHEN json_type(doc, '$.id') LIKE '%BIGINT'
                THEN TRY_CAST(doc ->> '$.id' AS BIGINT) END AS todo_id,
           CASE WHEN json_type(doc, '$.userId') LIKE '%BIGINT'
                THEN TRY_CAST(doc ->> '$.userId' AS BIGINT) END AS user_id,
           CASE WHEN json_type(doc, '$.title') = 'VARCHAR' THEN doc ->> '$.title' END AS title,
           CASE WHEN json_type(doc, '$.completed') = 'BOOLEAN'
                THEN (doc ->> '$.completed') = 'true' END AS completed
    FROM (
        SELECT * FROM attempts WHERE source_name = 'todos' AND succeeded
        UNION ALL BY NAME
        SELECT 'files' AS source_name, * FROM files WHERE is_todo
    )
), payloads AS (
    SELECT request_id, run_id, attempt, site_id, sent_at, logged_at, body, doc,
           todo_id, user_id, title, completed
    FROM todo_documents
    WHERE source_name = 'todos' AND len(json_keys(doc)) > 0
), latest_payloads AS (
    SELECT * FROM payloads
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY run_id DESC, attempt DESC) = 1
), collections AS (
    SELECT run_id, attempt, site_id, logged_at, doc FROM attempts
    WHERE source_name = 'users' AND succeeded AND json_array_length(doc) > 0
), user_documents AS (
    SELECT run_id, attempt, site_id, folder_id, user_no::INT AS user_no,
           CASE WHEN json_type(member, '$.id') LIKE '%BIGINT'
                THEN TRY_CAST(member ->> '$.id' AS BIGINT) END AS user_id,
           [CASE WHEN json_type(found) = 'VARCHAR' THEN found ->> '$' END
            FOR found IN json_extract(member, [
                '$.name', '$.username', '$.email', '$.phone', '$.website', '$.company.name',
                '$.address.city', '$.address.zipcode', '$.address.geo.lat', '$.address.geo.lng'
            ])] AS texts
    FROM (
        SELECT * EXCLUDE (items), unnest(items) AS member, generate_subscripts(items, 1) AS user_no
        FROM (
            SELECT run_id, attempt, site_id, json_extract(doc, '$[*]') AS items FROM collections
            UNION ALL BY NAME
            SELECT folder_id, json_extract(doc, '$.users[*]') AS items FROM files WHERE is_users
        )
    )
), listed_users AS (
    SELECT * EXCLUDE (texts), texts[1] AS user_name, texts[2] AS username, texts[3] AS email,
           texts[4] AS phone, texts[5] AS website, texts[6] AS company_name, texts[7] AS city,
           texts[8] AS zipcode, texts[9] AS geo_lat, texts[10] AS geo_lng
    FROM user_documents
), members AS (
    SELECT * EXCLUDE (folder_id) FROM listed_users WHERE folder_id IS NULL
), request_endings AS (
    -- Every attempt that a request may make is tried in turn; the users request has no id.
    SELECT r.run_id, r.site_id, r.request_id, r.attempt::INT AS attempt, a.status, a.body, a.doc,
           CASE WHEN coalesce(a.retryable, true) THEN 'exhausted'
                WHEN a.succeeded AND r.request_id IS NULL AND json_array_length(a.doc) > 0
                  OR a.succeeded AND r.request_id IS NOT NULL AND len(json_keys(a.doc)) > 0
                THEN 'saved'
                ELSE 'rejected' END AS outcome
    FROM (
        SELECT *, unnest(generate_series(1, allowed)) AS attempt
        FROM (
            SELECT *, unnest(list_append(generate_series(start_id, end_id), NULL)) AS request_id
            FROM valid_runs
        )
    ) r
    LEFT JOIN attempts a ON a.run_id = r.run_id AND a.attempt = r.attempt
                        AND a.request_id IS NOT DISTINCT FROM r.request_id
    WHERE NOT a.retryable OR r.attempt = r.allowed
    QUALIFY row_number() OVER (PARTITION BY r.run_id, r.request_id ORDER BY r.attempt) = 1
), saved_payloads AS (
    SELECT p.* FROM payloads p JOIN request_endings e USING (run_id, request_id, attempt)
), saved_members AS (
    SELECT m.* REPLACE (e.site_id AS site_id)
    FROM members m JOIN request_endings e USING (run_id, attempt)
    WHERE e.request_id IS NULL
), folder_todos AS (
    SELECT folder_id, file_path, malformed, todo_id, user_id, title, completed
    FROM todo_documents WHERE source_name = 'files'
), folder_users AS (
    SELECT * EXCLUDE (run_id, attempt, site_id) FROM listed_users WHERE folder_id IS NOT NULL
), folder_checks AS (
    SELECT folder_id,
           CASE WHEN bool_or(malformed) THEN 'malformed_file'
                WHEN NOT bool_or(is_todo) THEN 'no_todos'
                WHEN folder_id NOT IN (SELECT folder_id FROM folder_users) THEN 'no_users'
                WHEN folder_id IN (SELECT folder_id FROM folder_users
                                   GROUP BY folder_id, user_id HAVING count(*) > 1)
                THEN 'duplicate_users'
                ELSE 'merged' END AS outcome
    FROM files GROUP BY folder_id
), folder_merged AS (
    SELECT t.folder_id, todo_id, t.user_id, title, completed, length(title) AS title_length,
           CASE WHEN completed THEN 'done' WHEN NOT completed THEN 'not_done' END AS completed_text,
           u.* EXCLUDE (folder_id, user_no, user_id)
    FROM folder_todos t
    LEFT JOIN folder_users u
        ON u.folder_id = t.folder_id AND u.user_id IS NOT DISTINCT FROM t.user_id
    WHERE t.folder_id IN (SELECT folder_id FROM folder_checks WHERE outcome = 'merged')
)
