-- Every landed file with the first verdict that applies to it.
SELECT *,
       CASE WHEN left(file_name, 1) IN ('.', '_') THEN 'hidden'
            WHEN body = '' THEN 'empty'
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN json_type(body) <> 'OBJECT' THEN 'malformed'
            WHEN json_type(body, '$.movie') IS DISTINCT FROM 'OBJECT' THEN 'no_movie'
            WHEN json_type(body, '$.credits') IS DISTINCT FROM 'OBJECT' THEN 'no_credits'
            ELSE 'complete' END AS verdict,
       verdict IN ('no_credits', 'complete') AS readable
FROM landed_files
