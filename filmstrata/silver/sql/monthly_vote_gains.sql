WITH steps AS (
    SELECT fetch_month, movie_id,
           movie.vote_count - lag(movie.vote_count) OVER (PARTITION BY movie_id ORDER BY fetched_at)
               AS gain
    FROM ({{distinct_bundles}})
    WHERE movie.vote_count IS NOT NULL
), gains AS (
    SELECT fetch_month, movie_id, sum(gain)::BIGINT AS vote_gain FROM steps GROUP BY ALL
)
SELECT fetch_month,
       row_number() OVER (PARTITION BY fetch_month ORDER BY vote_gain DESC, movie_id)::INT AS place,
       movie_id, vote_gain
FROM gains
WHERE vote_gain > 0
QUALIFY place <= 10
