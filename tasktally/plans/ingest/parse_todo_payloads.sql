SELECT request_id, run_id, attempt,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            WHEN len(json_keys(doc)) = 0 THEN 'empty'
            WHEN todo_id IS NULL AND json_type(doc, '$.id') <> 'NULL'
              OR user_id IS NULL AND json_type(doc, '$.userId') <> 'NULL'
              OR title IS NULL AND json_type(doc, '$.title') <> 'NULL'
              OR completed IS NULL AND json_type(doc, '$.completed') <> 'NULL' THEN 'mistyped'
            ELSE 'ok' END AS verdict,
       todo_id, user_id, title, completed
FROM todo_documents WHERE source_name = 'todos'
