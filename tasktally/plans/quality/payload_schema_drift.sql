SELECT field_name,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
       count(*) AS payloads, count(DISTINCT site_id) AS sites,
       min(sent_at) AS first_seen, max(sent_at) AS last_seen,
       field_name IN ('userId', 'id', 'title', 'completed') AS listed
FROM (
    SELECT site_id, sent_at, unnest(json_keys(doc)) AS field_name,
           unnest(json_type(doc, '$.*')) AS kind
    FROM payloads
)
GROUP BY 1, 2
