WITH details AS (
    SELECT DISTINCT ON (movie_id) movie_id, movie.title AS title, fetched_at AS details_at
    FROM bundles WHERE movie IS NOT NULL ORDER BY fetched_at DESC
), newest_credits AS (
    SELECT movie_id, max(fetched_at) AS fetched_at
    FROM bundles WHERE credits IS NOT NULL GROUP BY movie_id
), people AS (
    SELECT DISTINCT movie_id, fetched_at AS credits_at, director, cast_names, cast_size, crew_size
    FROM ({{cleaned_bundles}}) JOIN newest_credits USING (movie_id, fetched_at)
)
SELECT * FROM details LEFT JOIN people USING (movie_id)
