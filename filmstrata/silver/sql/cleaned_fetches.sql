SELECT DISTINCT movie_id, fetched_at,
       * EXCLUDE (movie_id, fetched_at, identified, complete, released)
FROM ({{cleaned_bundles}})
