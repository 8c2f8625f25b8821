WITH fetches AS (
    SELECT DISTINCT movie_id, fetched_at, movie.status AS status
    FROM bundles WHERE movie IS NOT NULL
), marked AS (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at)
            - row_number() OVER (PARTITION BY movie_id, status ORDER BY fetched_at) AS island
    FROM fetches
), runs AS (
    SELECT movie_id, status, min(fetched_at) AS valid_from, count(*) AS n_fetches
    FROM marked GROUP BY movie_id, status, island
)
SELECT movie_id, row_number() OVER in_time AS version_no, status, valid_from,
       lead(valid_from) OVER in_time AS valid_to, n_fetches
FROM runs
WINDOW in_time AS (PARTITION BY movie_id ORDER BY valid_from)
