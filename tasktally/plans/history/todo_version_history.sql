WITH sighted AS (
    SELECT *, row_number() OVER fetches AS place, count(*) OVER (PARTITION BY request_id) AS places,
           (todo_id, user_id, title, completed)
               IS DISTINCT FROM lag((todo_id, user_id, title, completed)) OVER fetches AS changed
    FROM payloads WINDOW fetches AS (PARTITION BY request_id ORDER BY run_id, attempt)
)
SELECT request_id, row_number() OVER versions::INT AS version_no,
       todo_id, user_id, title, completed,
       coalesce(lead(place) OVER versions, places + 1) - place AS sightings,
       sent_at AS valid_from, lead(sent_at) OVER versions AS valid_to
FROM sighted WHERE changed WINDOW versions AS (PARTITION BY request_id ORDER BY place)
