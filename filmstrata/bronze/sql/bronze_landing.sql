SELECT DISTINCT movie_id,
       CASE WHEN 'movie_id=' || movie_id || '.json' IN (SELECT file_name FROM landed_files)
                THEN 'skipped_exists'
            WHEN movie_id IN (SELECT movie_id FROM ({{usable_details}})) THEN 'saved'
            ELSE 'not_found' END AS status
FROM movie_requests
