WITH newest AS (
    SELECT DISTINCT ON (movie_id) movie_id, credits
    FROM bundles WHERE credits IS NOT NULL ORDER BY fetched_at DESC
), acting AS (
    SELECT movie_id, generate_subscripts(credits."cast", 1) AS n, unnest(credits."cast") AS e
    FROM newest
), working AS (
    SELECT movie_id, generate_subscripts(credits.crew, 1) AS n, unnest(credits.crew) AS e
    FROM newest
)
SELECT movie_id, 'cast' AS credit_type, n::INT AS entry_no, e.id AS person_id,
       e.name AS person_name, e."character" AS role_name, e."order" AS billing
FROM acting WHERE e IS NOT NULL
UNION ALL
SELECT movie_id, 'crew', n::INT, e.id, e.name, e.job, NULL FROM working WHERE e IS NOT NULL
