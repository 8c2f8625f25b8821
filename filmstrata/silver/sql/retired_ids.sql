SELECT movie_id, arg_max(movie.id, fetched_at) AS current_id, max(fetched_at) AS seen_at
FROM bundles
WHERE movie.id IS NOT NULL
GROUP BY movie_id
HAVING current_id <> movie_id
