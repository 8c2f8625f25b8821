SELECT movie_id, fetched_at,
       CASE WHEN b.movie IS NULL THEN 'no_details'
            WHEN b.movie.id IS NULL THEN 'no_id'
            WHEN coalesce(trim(b.movie.title, ' '), '') = '' THEN 'no_title'
            WHEN d.id IS NULL THEN 'superseded'
            WHEN NOT d.complete THEN 'too_sparse'
            WHEN NOT d.released THEN 'not_released' END AS reason
FROM ({{distinct_bundles}}) b
LEFT JOIN ({{deciding_bundles}}) d USING (movie_id, fetched_at)
WHERE reason IS NOT NULL
