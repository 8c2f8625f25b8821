SELECT movie_id, fetched_at AS last_fetched_at,
       CASE WHEN movie IS NULL THEN 'no_details'
            WHEN credits IS NULL THEN 'no_credits'
            WHEN movie.status IS DISTINCT FROM 'Released' THEN 'unreleased'
            WHEN present - fetched_at > 90 * 86400 THEN 'stale' END AS reason
FROM (
    SELECT DISTINCT ON (movie_id) *, max(fetched_at) OVER () AS present
    FROM bundles ORDER BY fetched_at DESC
)
WHERE reason IS NOT NULL
