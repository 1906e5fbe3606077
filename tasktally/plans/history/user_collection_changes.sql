WITH numbered AS (
    SELECT site_id, run_id, attempt,
           row_number() OVER (PARTITION BY site_id ORDER BY run_id, attempt) AS place
    FROM collections
), entries AS (
    SELECT site_id, place, user_id, city, company_name
    FROM members JOIN numbered USING (site_id, run_id, attempt) WHERE user_id IS NOT NULL
    QUALIFY user_no = min(user_no) OVER (PARTITION BY run_id, attempt, user_id)
), compared AS (
    SELECT site_id, place, user_id,
           CASE WHEN o.user_id IS NULL THEN 'added' WHEN n.user_id IS NULL THEN 'removed'
                WHEN o.city IS DISTINCT FROM n.city
                  OR o.company_name IS DISTINCT FROM n.company_name THEN 'changed'
           END AS change_kind,
           o.city AS old_city, n.city AS new_city,
           o.company_name AS old_company, n.company_name AS new_company
    FROM entries n
    FULL JOIN (SELECT * REPLACE (place + 1 AS place) FROM entries) o USING (site_id, place, user_id)
)
SELECT run_id, attempt, user_id, site_id, change_kind, old_city, new_city, old_company, new_company
FROM compared JOIN numbered USING (site_id, place) WHERE place > 1 AND change_kind IS NOT NULL
