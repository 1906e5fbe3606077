SELECT row_number() OVER (ORDER BY todo_id NULLS LAST, request_id) AS row_no,
       array_to_string([
           CASE WHEN regexp_matches(cell, '[,"\r\n]') THEN '"' || replace(cell, '"', '""') || '"'
                ELSE coalesce(cell, '') END
           FOR cell IN [
               todo_id::VARCHAR, user_id::VARCHAR, title,
               CASE WHEN completed THEN 'True' WHEN NOT completed THEN 'False' END,
               title_length::VARCHAR, completed_text, user_name, username, email, phone, website,
               company_name, city, zipcode, geo_lat, geo_lng
           ]
       ], ',') AS csv_record
FROM merged
