WITH cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE (request_id))::VARCHAR FROM merged)
    UNPIVOT INCLUDE NULLS (cell FOR found IN (COLUMNS(*)))
), names AS (
    SELECT unnest(['todo_id', 'user_id', 'completed', 'title_length']) AS column_name,
           false AS is_text
    UNION ALL
    SELECT unnest(['title', 'completed_text', 'user_name', 'username', 'email', 'phone', 'website',
                   'company_name', 'city', 'zipcode', 'geo_lat', 'geo_lng']), true
)
SELECT column_name, count(found) AS row_count, count(found) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       CASE WHEN is_text THEN count(*) FILTER (cell = '') END AS empty_count,
       CASE WHEN is_text THEN max(length(cell)) END AS max_length
FROM names LEFT JOIN cells ON found = column_name GROUP BY column_name, is_text
